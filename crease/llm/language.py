"""Identify languages by compression: a text is in the language whose sample compresses it best."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.tables import packed, unpacked

UNKNOWN = "und"
RESULTS = ("language", "score", "accepted")
#: ASCII characters other than letters become spaces.
LETTERS_ONLY = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def letters(text: str) -> bytes:
    """The lower-cased words of a text without digits and punctuation."""
    return b" ".join(text.lower().encode(errors="replace").translate(LETTERS_ONLY).split())


def learn_languages(
    labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", docs_per_language: int = 100, sample_bytes: int = 32_000
) -> dict[str, bytes]:
    """A sample of raw text of each language, to serve as its compression dictionary.

    Up to ``docs_per_language`` texts are chosen by a hash of ``key`` and an
    equal share of ``sample_bytes`` is cut from each, so what reaches the
    driver is bounded per language. Rows with a null language or text are left
    out.
    """
    rows = labelled.select(F.col(f"`{language}`").cast("string").alias("language"), F.col(f"`{text}`").alias("text"), F.xxhash64(F.col(f"`{key}`")).alias("draw"))
    chosen = (
        rows.filter(F.col("language").isNotNull() & (F.length(F.trim("text")) > 0))
        .withColumn("n", F.row_number().over(Window.partitionBy("language").orderBy("draw", "text")))
        .filter(F.col("n") <= docs_per_language)
        .select("language", "draw", F.substring("text", 1, sample_bytes).alias("text"))
    )
    texts: dict[str, list[bytes]] = {}
    for row in sorted(chosen.collect()):
        texts.setdefault(row["language"], []).append(letters(row["text"]))
    return {name: b" ".join(cut_evenly(found, sample_bytes)) for name, found in texts.items()}


def cut_evenly(texts: list[bytes], total: int) -> list[bytes]:
    """Beginnings of the texts that together hold at most ``total`` bytes, short texts leaving room to long ones."""
    cut, room = [], total
    for i, text in enumerate(sorted(texts, key=len)):
        cut.append(text[: room // (len(texts) - i)])
        room -= len(cut[-1])
    return cut


class Profiles:
    """Compressors primed with one language each."""

    def __init__(self, samples: dict[str, bytes], level: int = 5, block_bytes: int = 4096):
        self.names, self.block_bytes = sorted(samples), block_bytes
        self.compressors = []
        for name in self.names:
            primed = zstandard.ZstdCompressionDict(samples[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            primed.precompute_compress(level=level)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=primed, write_content_size=False, write_dict_id=False))

    def classify(self, text: str, min_margin: float) -> tuple[str, float, bool]:
        """Language, margin over the second best (0 to 1) and whether the margin is wide enough."""
        if not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        data = letters(text)
        blocks = [data[i : i + self.block_bytes] for i in range(0, len(data), self.block_bytes)]
        sizes = sorted((sum(len(c.compress(block)) for block in blocks), name) for c, name in zip(self.compressors, self.names, strict=True))
        margin = 1.0 if len(sizes) == 1 else (sizes[1][0] - sizes[0][0]) / sizes[1][0]
        return sizes[0][1], margin, margin >= min_margin


def with_language(docs: DataFrame, samples: dict[str, bytes], text: str = "text", min_margin: float = 0.01) -> DataFrame:
    """Add ``language``, ``score`` and ``accepted`` to each document.

    The whole text, lower-cased and reduced to letters, is compressed in blocks, once per language, each time with
    that language's sample as dictionary; the smallest total wins. ``score``
    is how much smaller it is than the second smallest, as a share; below
    ``min_margin`` the answer is not accepted. A text that is null or has no
    letter gets ``und``, score 0, not accepted. Existing columns of these names
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    @F.arrow_udf("language string, score double, accepted boolean")
    def classified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        profiles = Profiles(shared.value)
        for texts in batches:
            found = [profiles.classify(text or "", min_margin) for text in texts.to_pylist()]
            columns = zip(*found, strict=True) if found else ([], [], [])
            types = (pa.string(), pa.float64(), pa.bool_())
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], list(RESULTS))

    return unpacked(packed(docs, found=classified(F.col(f"`{text}`"))).select("row", "found.*"), RESULTS)
