"""Score texts with language models learned from a corpus: prediction by partial matching, and single words.

The main model predicts each byte of a text from the bytes before it. It is a
trie of byte contexts up to a fixed length. A byte that the longest known
context has never preceded costs an escape, and the next shorter context
decides among the bytes not excluded already.

Texts are read as lower-cased words (A-Z only) with single spaces between
them, and an end. A null text has no words.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.codes import Codes, Feature, code_counts, with_sums
from crease.llm.tables import stored
from crease.llm.words import WordHashes, utf8

#: Stands for the end of a text, and for what is before its start; UTF-8 has no such byte.
END = 0xFF
#: The longest context whose sequences fit into a code below its level.
MAX_ORDER = 6
LEVEL_BITS = 56


def sequence_codes(batch: pa.RecordBatch, order: int) -> Codes:
    """Each byte of the texts and their ends, as a number of that byte and the ``order`` bytes before it."""
    texts = [b" ".join(text.lower().split()) for text in utf8(batch["text"])]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    before = bytes([END]) * order
    joined = np.frombuffer(before + before.join(texts) + bytes([END]), np.uint8)
    codes = np.zeros(len(joined) - order, np.int64)
    for at in range(order + 1):
        codes = codes << 8 | joined[at : at + len(codes)]
    # Of the ends between two texts, only the first is predicted.
    chosen = np.arange(lengths.sum()) + np.repeat(np.arange(len(texts)) * (order - 1), lengths)
    return Codes(codes[chosen], lengths)


def _low_bytes(code: Column, n: int) -> Column:
    return code.bitwiseAND(F.lit((1 << 8 * n) - 1).cast("long"))


def _node(level: int, code: Column) -> Column:
    """A sequence, or its context, at a level of the trie."""
    return code.bitwiseOR(F.lit(level << LEVEL_BITS).cast("long"))


def sequence_scores(counts: DataFrame, order: int) -> DataFrame:
    """``code``, ``seen`` and ``score``, the log10 probability of each sequence's last byte after those before it.

    ``counts`` has every sequence with its number in the texts that are
    learned from (``counted``). In a context that preceded n bytes, q of them
    different, a byte has the probability (its number) / (n + q), and the
    escape q / (n + q). After an escape, bytes of the longer context no longer
    count. All of them follow the shorter context too, so their number there
    can be summed once for each context (``below``). Without any context left,
    all other bytes are equally likely.
    """
    code, levels = F.col("code"), range(order + 1)
    nodes = F.array(*(_node(k, _low_bytes(code, k + 1)) for k in levels))
    learned = counts.filter("counted > 0").select(F.explode(nodes).alias("node"), "counted")
    trie = stored(learned.groupBy("node").agg(F.sum("counted").alias("n")), "sequences")

    level = F.shiftright("node", LEVEL_BITS)
    context = F.shiftleft(level, LEVEL_BITS).bitwiseOR(F.shiftright(_low_bytes(F.col("node"), LEVEL_BITS // 8), 8))
    mask = F.element_at(F.array(*(F.lit((1 << 8 * k) - 1).cast("long") for k in levels)), (level + 1).cast("int"))
    shorter = F.when(level > 0, F.shiftleft(level - 1, LEVEL_BITS).bitwiseOR(F.col("node").bitwiseAND(mask)))
    below = trie.select(F.col("node").alias("short_node"), F.col("n").alias("below"))
    linked = trie.select("n", context.alias("context"), shorter.alias("shorter")).join(below, F.col("shorter") == F.col("short_node"), "left")
    contexts = stored(linked.groupBy("context").agg(F.sum("n").alias("total"), F.count("*").alias("distinct"), F.sum("below").alias("below")), "contexts")

    known = counts.filter("counted > 0").withColumn("context", _node(order, F.shiftright("code", 8)))
    known = known.join(contexts, "context").select("code", "seen", F.log10(F.col("counted") / (F.col("total") + F.col("distinct"))).alias("score"))

    steps = F.array(*(F.struct(F.lit(-k).alias("step"), _node(k, _low_bytes(code, k + 1)).alias("node"), _node(k, F.shiftright(_low_bytes(code, k + 1), 8)).alias("context")) for k in levels))
    new = counts.filter("counted = 0").select("code", "seen", F.inline(steps)).join(trie, "node", "left").join(contexts, "context", "left")
    chain = new.groupBy("code", "seen").agg(F.array_sort(F.collect_list(F.struct("step", "n", "total", "distinct", "below"))).alias("chain"))
    return known.union(chain.select("code", "seen", _escaped("chain").alias("score")))


def _escaped(chain: str) -> Column:
    """Score of a byte by its contexts from the longest to the shortest."""
    start = F.struct(F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("out"), F.lit(0).cast("long").alias("kinds"), F.lit(False).alias("found"))

    def step(state: Column, at: Column) -> Column:
        kinds = at["distinct"] - state["kinds"]
        total = at["total"] - state["out"] + kinds
        found = at["n"].isNotNull()
        cost = F.when(found, F.log10(at["n"] / total)).when(kinds > 0, F.log10(kinds / total)).otherwise(0.0)
        after = F.struct(
            (state["score"] + cost).alias("score"), F.coalesce(at["below"], F.lit(0).cast("long")).alias("out"), at["distinct"].alias("kinds"), found.alias("found")
        )
        return F.when(state["found"] | at["total"].isNull(), state).otherwise(after)

    return F.aggregate(chain, start, step, lambda s: s["score"] - F.when(s["found"], 0.0).otherwise(F.log10(256 - s["kinds"])))


def word_codes(batch: pa.RecordBatch, hashes: WordHashes) -> Codes:
    """The words of the texts and their ends, as hashes."""
    words = [[*text.lower().split(), b""] for text in utf8(batch["text"])]
    codes = np.concatenate([np.empty(0, np.uint64), *map(hashes.of, words)])
    return Codes((codes >> np.uint64(1)).view(np.int64), np.fromiter(map(len, words), np.int64, len(words)))


def word_scores(counts: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """``code``, ``seen``, ``word_score`` (log10 probability by smoothed frequency) and ``known`` (1 if learned)."""
    tokens, kinds = counts.filter("counted > 0").agg(F.coalesce(F.sum("counted"), F.lit(0)), F.count("*")).first()
    share = (F.col("counted") + smoothing) / (tokens + smoothing * (kinds + 1))
    return counts.select("code", "seen", F.log10(share).alias("word_score"), (F.col("counted") > 0).cast("long").alias("known"))


def with_text_scores(docs: DataFrame, learned_from: Column, key: str = "doc_id", text: str = "text", order: int = 5) -> DataFrame:
    """The log10 probability of every text by models of the texts where ``learned_from`` is true.

    Returns ``key``, ``learned`` (whether the text was learned from),
    ``score`` (by partial matching with contexts of up to ``order`` bytes),
    ``symbols`` (bytes and end), ``word_score`` (by the frequencies of single
    words and of the end), ``words`` (the end included) and ``known`` (those
    that were learned). Dividing a score by its number of symbols or words makes texts
    of different length comparable.

    All texts are counted and scored whole. Null and empty texts are an end
    only. Repeated rows are scored each, and count each. Without any text to
    learn from, all bytes are equally likely. A null ``learned_from`` is false.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be 1 to {MAX_ORDER}")
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(learned_from, F.lit(False)).alias("learned"), F.col(f"`{text}`").alias("text"))
    sequences, words = partial(sequence_codes, order=order), partial(word_codes, hashes=WordHashes())
    by_bytes = stored(code_counts(rows, sequences, "learned"), "sequence-counts")
    by_words = stored(code_counts(rows, words, "learned"), "word-counts")
    features = {
        "byte": Feature(sequences, stored(sequence_scores(by_bytes, order), "sequence-scores")),
        "word": Feature(words, stored(word_scores(by_words), "word-scores")),
    }
    found = with_sums(rows, features, ["key", "learned"])
    return found.select(
        F.col("key").alias(key), "learned", "score", F.col("byte_count").alias("symbols"), "word_score", F.col("word_count").alias("words"), "known"
    )
