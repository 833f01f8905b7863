"""Find words that are one letter away from a much more frequent word, and group spelling variants by their main form."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.tables import stored

#: Words are runs of these 90 characters once A-Z are lowered, so there are at most 8,100 pairs of letters.
LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Counts of so many different words are kept in a task before they are passed on.
HELD_WORDS = 200_000


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its number in all texts; A-Z are lowered. Null texts have no words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for batch in batches:
            for start in range(0, len(batch), 256):
                texts = [t for t in batch["text"].slice(start, 256).to_pylist() if t]
                held.update(LETTERS.findall("\n".join(texts).encode(errors="replace").lower().decode()))
                if len(held) >= HELD_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(list(held)), pa.array(list(held.values()), pa.int64())], ["word", "n"])
                    held.clear()
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(list(held)), pa.array(list(held.values()), pa.int64())], ["word", "n"])

    parts = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def rarest(word: str, frequency: dict[str, int]) -> list[int]:
    """Places of the three rarest letter pairs of a word, in order; equal pairs count as one."""
    ranked = sorted((frequency[word[i : i + 2]], word[i : i + 2], i) for i in range(len(word) - 1))
    last = ranked[min(3, len(ranked)) - 1][:2]
    return sorted(i for *pair, i in ranked if tuple(pair) <= last)


def pivots(word: str, places: list[int], frequency: dict[str, int]) -> tuple[int, int]:
    """The two of these letter pairs that don't overlap and are rarest together.

    From left to right, the best choice of two that ends at a pair is that
    pair and the rarest one that ended before it.
    """
    best, first, waiting = None, None, []
    for i in places:
        waiting.append((frequency[word[i : i + 2]], i))
        while waiting and waiting[0][1] <= i - 2:
            first = min(waiting.pop(0), first or (float("inf"), 0))
        if first:
            best = min(best or (float("inf"),), (first[0] + frequency[word[i : i + 2]], first[1], i))
    return best[1:]


def shared_keys(word: str, i: int, lengths: tuple[int, ...]) -> Iterator[str]:
    """What a word has in common with another one around the letter pair at ``i``, if one letter elsewhere differs.

    The letter is on one side of the pair, so the other side is the same in
    both words. Of the side with the letter, either the half next to the pair
    or the rest is the same, too. The half is that of a word longer by one of
    ``lengths``.
    """
    after, size = i + 2, len(word)
    for half in {(size + more - after) // 2 for more in lengths if size + more >= after}:
        if after + half <= size:
            yield f"{i}>{word[: after + half]}"
    for rest in {(size + more - after + 1) // 2 for more in lengths if size + more >= after}:
        if rest <= size - after:
            yield f"{i}>{word[:after]}>{word[size - rest :]}"
    for half in {(i + more) // 2 for more in lengths if i + more >= 0}:
        if half <= i:
            yield f"{size - i}<{word[i - half :]}"
    for rest in {(i + more + 1) // 2 for more in lengths if i + more >= 0}:
        if rest <= i:
            yield f"{size - i}<{word[:rest]}<{word[i:]}"


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of different words that one inserted, deleted or replaced letter turns into each other.

    ``words`` has each ``word`` once, of four letters or more from ``LETTERS``.
    One letter can spoil only one of two letter pairs that don't overlap, so
    the other one is in both words. If they are chosen among the three rarest
    pairs of a word, it is among the three rarest of the other word, or this
    holds with the words exchanged. So the two pivots of each word meet the
    three rarest pairs of the others that have the same letters on one side
    (see ``shared_keys``), and the words that meet are compared.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2))
    frequency = {r["pair"]: r["n"] for r in words.select(F.explode(F.array_distinct(pairs)).alias("pair")).groupBy("pair").agg(F.count("*").alias("n")).collect()}

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4096):
                rows, keys, pivotal = [], [], []
                for word in batch["word"].slice(start, 4096).to_pylist():
                    places = rarest(word, frequency)
                    own = {k for i in pivots(word, places, frequency) for k in shared_keys(word, i, (0,))}
                    for found, pivot in ((own, True), ({k for i in places for k in shared_keys(word, i, (-1, 0, 1))}, False)):
                        keys += [xxhash.xxh3_64_intdigest(k) - (1 << 63) for k in found]
                        rows += [word] * len(found)
                        pivotal += [pivot] * len(found)
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.string()), pa.array(keys, pa.int64()), pa.array(pivotal, pa.bool_())], ["word", "key", "pivot"])

    index = stored(words.select("word").mapInArrow(keyed, "word string, key long, pivot boolean"), "letter-pairs")
    chosen = index.filter("pivot").select(F.col("word").alias("a"), "key")
    met = chosen.join(index.filter("not pivot").select(F.col("word").alias("b"), "key"), "key").filter("a != b")
    near = met.filter((F.abs(F.length("a") - F.length("b")) <= 1) & (F.call_function("levenshtein", F.col("a"), F.col("b"), F.lit(1)) == 1))
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def followed(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from ``form`` to ``form``.

    Each step replaces a word's root by the root of that, which doubles the
    distance; forms grow more frequent along the way, so there are no circles.
    """
    roots = stored(forms.filter("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not roots.join(further, "root", "left_semi").take(1):
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(counts: DataFrame, min_letters: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Words with the more frequent word that they are probably a spelling of.

    ``counts`` has each ``word`` once with its number ``n`` (see
    ``word_counts``). Of those with at least ``min_letters`` letters (four or
    more) that occur ``min_count`` times, near words differ in one inserted,
    deleted or replaced letter. The ``form`` of a word is its most frequent
    near word, the first in code-point order among equals, if that occurs
    ``times`` as often; else null. ``root`` is the end of the chain of forms,
    or the word itself.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (number of near
    words) and ``form_n``. Null words are left out.
    """
    if min_letters < 4 or times < 2:
        raise ValueError("words need four letters, and forms twice the count")
    words = stored(counts.filter((F.length("word") >= min_letters) & (F.col("n") >= min_count)).select("word", "n"), "words")
    near = stored(near_words(words), "near-words")
    both = near.select(F.col("a").alias("word"), F.col("b").alias("other")).union(near.select("b", "a"))
    numbered = both.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = numbered.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    enough = -F.col("best.n") >= times * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", F.when(enough, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(enough, -F.col("best.n")).alias("form_n")
    )
    forms = stored(forms, "forms")
    return forms.join(followed(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
