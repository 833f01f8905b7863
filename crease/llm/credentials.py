"""Find credentials in texts and tell copied examples from one owner's live-looking ones."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType

from crease.llm.tables import stored

#: A password, secret, token or API key given a value: the value is group 2.
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Long tokens of mixed characters, as issued by services that mark theirs in no known way.
OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "opaque")
PLACEHOLDER = re.compile(r"example|sample|dummy|your|changeme|x{4}|1234567|(.)\1{5}", re.IGNORECASE)

SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "secret": pa.int64(), "random": pa.bool_()})


def looks_random(value: str, min_bits: float = 2.5) -> bool:
    """Whether a value has the character entropy of an issued secret and no placeholder in it."""
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return entropy >= min_bits and not PLACEHOLDER.search(value)


def candidates(text: str) -> list[dict]:
    """Every span of a text that may be a credential, with a hash of its value."""
    found = [("assign", m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", m.span(), m[0]) for m in HEX.finditer(text)]
    known = sorted(span for _, span, _ in found)
    for m in OPAQUE.finditer(text):
        mixed = re.search("[0-9]", m[0]) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0])
        if mixed and not any(start < m.end() and m.start() < end for start, end in known):
            found.append(("opaque", m.span(), m[0]))
    return [
        {"kind": kind, "start": start, "end": end, "secret": xxhash.xxh64_intdigest(value) - (1 << 63), "random": looks_random(value)}
        for kind, (start, end), value in found
    ]


@F.arrow_udf(ArrayType(from_arrow_schema(pa.schema(SPAN))))
def credential_candidates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([candidates(text or "") for text in texts.to_pylist()], pa.list_(SPAN))


def find_credentials(
    docs: DataFrame, key: str = "doc_id", text: str = "text", repository: str = "doc_id", owner: str = "source", max_owners: int = 1
) -> DataFrame:
    """Credentials of each text, judged by how many repositories and owners hold the same value.

    A value that several owners have is a copied example. One that stays with
    at most ``max_owners`` owners and looks random is live-looking. Passwords
    and keys assigned by name, access key ids and long hexadecimal strings are
    always reported; unmarked opaque tokens only if they are live-looking.

    Returns one row per row of ``docs`` with ``key`` and ``spans``: kind,
    start and end (characters, end exclusive), repositories, owners and live,
    by start and then by kind in the order of ``KINDS``. A null or empty text
    has no spans; all null owners count as one owner.
    """
    found = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"), F.col(f"`{key}`").alias("key"),
            F.coalesce(F.col(f"`{repository}`").cast("string"), F.lit("")).alias("repository"),
            F.coalesce(F.col(f"`{owner}`").cast("string"), F.lit("")).alias("owner"),
            credential_candidates(F.col(f"`{text}`")).alias("found"),
        ),
        "credential-candidates",
    )
    spans = found.select("row_id", "repository", "owner", F.inline("found"))
    ownership = spans.groupBy("secret").agg(
        F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners")
    )
    order = sum((F.when(F.col("kind") == kind, i).otherwise(0) for i, kind in enumerate(KINDS)), F.lit(0))
    judged = (
        spans.join(ownership, "secret")
        .withColumn("live", F.col("random") & (F.col("owners") <= max_owners))
        .filter((F.col("kind") != "opaque") | F.col("live"))
        .groupBy("row_id")
        .agg(F.array_sort(F.collect_list(F.struct("start", order.alias("rank"), "end", "kind", "repositories", "owners", "live"))).alias("spans"))
    )
    plain = F.transform("spans", lambda s: F.struct(*(s[c].alias(c) for c in ("kind", "start", "end", "repositories", "owners", "live"))))
    return found.select("row_id", "key").join(judged, "row_id", "left").select(
        F.col("key").alias(key), F.coalesce(plain, F.array()).alias("spans")
    )
