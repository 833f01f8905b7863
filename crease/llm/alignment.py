"""Align the tokens of two tokenizers, and count which tokens stand for the same text.

Both tokenize a space and the text. All steps over tokens are Arrow and numpy
operations on the flat tokens of many documents at once: each token is known
by the document it is in and by where its bytes end there.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from crease.llm.codes import Codes, Feature, pieces, with_sums
from crease.llm.tables import stored

#: How a byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are tokenized in pieces of about so many bytes.
PIECE_BYTES = 1 << 20
#: A pair of tokens is coded as the first one's id above that of the second.
ID_BITS = 24


class Tokenizer(NamedTuple):
    """Tokenizes texts, and has the bytes of every token."""

    encode: Callable[[list[str]], list[list[int]]]
    token_bytes: list[bytes]


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    printable = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def byte_level_tokenizer(description: bytes) -> Tokenizer:
    """From a ``tokenizer.json`` of byte-level pair encoding whose ids follow the order of merges; tokenizes a space and the text."""
    found = json.loads(description)
    special = {token["id"] for token in found["added_tokens"] if token["special"]}
    byte_of = byte_characters()
    ranks = {bytes(byte_of[c] for c in token): i for token, i in found["model"]["vocab"].items() if i not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    token_bytes = [b""] * (max(found["model"]["vocab"].values()) + 1)
    for token, i in ranks.items():
        token_bytes[i] = token
    return Tokenizer(lambda texts: [encoding.encode_ordinary(" " + text) for text in texts], token_bytes)


def piece_tokenizer(model: bytes) -> Tokenizer:
    """From a sentencepiece model with byte fallback, which puts the space before a text itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    token_bytes = [
        bytes([int(processor.id_to_piece(i)[1:-1], 16)]) if processor.is_byte(i) else processor.id_to_piece(i).replace("▁", " ").encode() for i in ids
    ]
    return Tokenizer(lambda texts: processor.encode(texts, num_threads=1), token_bytes)


def token_lists(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    """The tokens of each text; none if their bytes aren't a space and the text."""
    tokens = pa.array(tokenizer.encode(texts), pa.list_(pa.int32()))
    parts = pa.array(tokenizer.token_bytes, pa.binary()).take(tokens.flatten())
    joined = pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, parts), b"")
    same = pc.equal(joined, pa.array([b" " + text.encode() for text in texts], pa.binary()))
    return pc.if_else(same, tokens, pa.scalar([], tokens.type))


def token_ends(tokens: pa.ListArray, sizes: pa.Array) -> pa.Table:
    """``document``, ``end`` (bytes of the document up to the token's last) and ``token`` (number in the whole list) of every token."""
    document = pc.list_parent_indices(tokens)
    size = sizes.take(tokens.flatten())
    total = pc.cumulative_sum(size)
    first = pa.array(np.concatenate(([0], total.to_numpy()))[tokens.offsets.to_numpy()[:-1] - tokens.offsets[0].as_py()])
    return pa.table({"document": document, "end": pc.subtract(total, first.take(document)), "token": pa.array(np.arange(len(document)))})


def listed(values: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """The values up to each end, joined."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), values), separator)


def aligned_batch(a: pa.ListArray, b: pa.ListArray, sizes: tuple[pa.Array, pa.Array]) -> dict[str, pa.Array]:
    """The results of ``token_alignment`` for documents whose two token lists have the same bytes."""
    sides = token_ends(a, sizes[0]), token_ends(b, sizes[1])
    both = sides[0].join(sides[1], ["document", "end"], join_type="inner", right_suffix="_b", use_threads=False).sort_by("token")
    last_a, last_b = both["token"].to_numpy() + 1, both["token_b"].to_numpy() + 1
    n_docs, in_doc = len(a), both["document"].to_numpy()
    n_groups = np.bincount(in_doc, minlength=n_docs)
    texts = [listed(side.flatten().cast(pa.string()), last, ",") for side, last in ((a, last_a), (b, last_b))]
    groups = listed(pc.binary_join_element_wise(*texts, "|"), np.cumsum(n_groups), ";")

    # Every end of a token closes one stretch of text, which lies in one token of each side.
    document = [side["document"].to_numpy().astype(np.int64) for side in sides]
    ends = [(of << 32) + side["end"].to_numpy() for of, side in zip(document, sides, strict=True)]
    stretches = np.union1d(*ends)
    of_a, of_b = (side.flatten().to_numpy()[np.searchsorted(at, stretches)].astype(np.int64) for side, at in zip((a, b), ends, strict=True))
    pairs = pa.table({"document": stretches >> 32, "pair": of_a << ID_BITS | of_b}).group_by(["document", "pair"], use_threads=False).aggregate([([], "count_all")])
    pairs = pairs.take(pa.array(np.argsort(pairs["document"].to_numpy(), kind="stable")))
    offsets = pa.array(np.concatenate(([0], np.cumsum(np.bincount(pairs["document"].to_numpy(), minlength=n_docs)))), pa.int32())
    return {
        "n_a": pc.list_value_length(a).cast(pa.int64()), "n_b": pc.list_value_length(b).cast(pa.int64()), "n_groups": pa.array(n_groups), "groups": groups,
        "pairs": pa.ListArray.from_arrays(offsets, pairs["pair"].combine_chunks()), "times": pa.ListArray.from_arrays(offsets, pairs["count_all"].combine_chunks()),
    }


RESULT = [StructField(name, LongType()) for name in ("n_a", "n_b", "n_groups")] + [
    StructField("groups", StringType()), StructField("pairs", ArrayType(LongType())), StructField("times", ArrayType(LongType()))
]


def token_alignment(docs: DataFrame, byte_level: str, piece_model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The tokens of each text by two tokenizers, cut where tokens of both end.

    ``byte_level`` is the path of a ``tokenizer.json`` with byte-level pair
    encoding, ``piece_model`` that of a sentencepiece model; both are read on
    the driver and sent to the workers. Texts are tokenized after a space and
    without special tokens, whose names in a text are plain text.

    Returns ``key``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups``
    (``a1,a2|b1;a3|b2`` by token ids), and ``pairs`` with ``times``: each pair
    of tokens that share text (the first one's id above ``ID_BITS`` bits for the second), and how often.

    Null and empty texts, and those that a tokenizer doesn't give back byte by
    byte, have no tokens: zeros and empty values. Repeated rows are aligned each.
    """
    with open(byte_level, "rb") as a, open(piece_model, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = byte_level_tokenizer(files.value[0]), piece_tokenizer(files.value[1])
        sizes = tuple(pa.array(list(map(len, t.token_bytes)), pa.int64()) for t in tokenizers)
        for piece in (p for batch in batches for p in pieces(batch, PIECE_BYTES)):
            texts = [text or "" for text in piece["text"].to_pylist()]
            a, b = (token_lists(t, texts) for t in tokenizers)
            usable = pc.and_(pc.and_(pc.greater(pc.list_value_length(a), 0), pc.greater(pc.list_value_length(b), 0)), pa.array([text != "" for text in texts]))
            a, b = (pc.if_else(usable, side, pa.scalar([], side.type)) for side in (a, b))
            yield pa.RecordBatch.from_pydict({"key": piece["key"], **aligned_batch(a, b, sizes)})

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    found = rows.mapInArrow(aligned, StructType([rows.schema["key"], *RESULT]))
    return found.withColumnRenamed("key", key)


def pair_codes(batch: pa.RecordBatch) -> Codes:
    """The pairs of tokens of several documents."""
    lengths = pc.list_value_length(batch["pairs"]).to_numpy().astype(np.int64)
    return Codes(batch["pairs"].flatten().to_numpy(), lengths, batch["times"].flatten().to_numpy())


def pair_counts(alignments: DataFrame) -> DataFrame:
    """How often each pair of tokens shares text in all documents: ``code``, ``seen``.

    Pairs are counted in Arrow tables part by part, and the counts added up by Spark.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = pa.table({"code": batch["pairs"].flatten(), "n": batch["times"].flatten()})
            yield from flat.group_by("code", use_threads=False).aggregate([("n", "sum")]).rename_columns(["code", "n"]).to_batches()

    parts = alignments.select("pairs", "times").mapInArrow(counted, "code long, n long")
    return parts.groupBy("code").agg(F.sum("n").alias("seen"))


def with_pair_counts(alignments: DataFrame) -> DataFrame:
    """Replace the pairs of each document by what all documents say about them.

    Adds ``n_links`` (places where two tokens share text), ``n_best`` (those
    where no other first token shares text with the second one more often in
    all documents, ties included) and ``count_sum`` (over all places, how
    often their two tokens share text in all documents).
    """
    counts = stored(pair_counts(alignments), "pair-counts")
    second = F.col("code").bitwiseAND(F.lit((1 << ID_BITS) - 1).cast("long"))
    highest = counts.groupBy(second.alias("second")).agg(F.max("seen").alias("highest"))
    judged = counts.join(highest, second == F.col("second")).select(
        "code", "seen", (F.col("seen") == F.col("highest")).cast("long").alias("n_best"), F.col("seen").alias("count_sum")
    )
    kept = [name for name in alignments.columns if name not in ("pairs", "times")]
    return with_sums(alignments, {"pair": Feature(pair_codes, stored(judged, "pairs"))}, kept).withColumnRenamed("pair_count", "n_links")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file; the folder is by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
