"""Credentials in documents, told apart by who owns them across the corpus.

Candidates come from patterns. A value that many repositories and many
owners hold is an example that was copied around; a value that stays with
few and looks random is taken for a live credential.
"""

from __future__ import annotations

import hashlib
import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.texts import corpus_table, map_texts, whole_text
from tideway.operators.scan import cut_lineage

#: kind -> (pattern, group that holds the value, fewest characters of it), in the order of the results
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "jwt": (r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----", 0, 60),
}
BASE_KINDS = ("assign", "access", "hex")
#: One of these words must occur for ``assign`` to match; they are quick to look for.
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")

#: A value held by at least this many repositories and owners is an example.
EXAMPLE_REPOSITORIES = 3
EXAMPLE_OWNERS = 4
#: Parts that the holders of a value are dealt into.
HOLDER_SHARES = 16
#: A value is no random one if random values have so few different characters more rarely than this.
RARE = 1e-6
#: Alphabets a value may be drawn from, the smallest first.
ALPHABETS = ((re.compile(r"[0-9]+"), 10), (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 16), (re.compile(r"[a-z]+|[A-Z]+"), 26),
             (re.compile(r"[0-9a-z]+|[0-9A-Z]+"), 36), (re.compile(r"(?s:.+)"), 64))
#: A short piece again and again, three times at least.
REPEATED = re.compile(r"(?s:(.{1,8}?)\1{2,}(.{0,7}))")
#: Values put together from these words alone stand for a credential.
STAND_INS = re.compile(
    r"(?i:(?:(?:your|my|the|an?|some|enter|insert|put|add|replace|change|with|me|this|here|example|sample|dummy|fake|test"
    r"|demo|default|placeholder|redacted|hidden|removed|foo|bar|baz|qwerty|uiop|asdf|ghjkl|deadbeef|cafebabe|password"
    r"|passwd|secret|token|access|api|key|value|string|x{3,}+|AKIAIOSFODNN7)[-_.=+/]*+)+[0-9]{0,4}[-_.=+/]*)")
PLACEHOLDER = "[SECRET]"

_COMPILED = {kind: (re.compile(pattern, re.ASCII), group, least)
             for kind, (pattern, group, least) in PATTERNS.items()}


def looks_random(value: str) -> bool:
    """Whether ``value`` may have been drawn at random, judged by its length and alphabet.

    Repeated pieces, runs such as ``abcd`` or ``4321`` over three quarters of
    it, and stand-ins such as ``your_api_key_here`` were written by hand.
    """
    size = next(n for pattern, n in ALPHABETS if pattern.fullmatch(value))
    few = len(set(value))
    if few < size and math.comb(size, few) * (few / size) ** len(value) < RARE:
        return False
    if STAND_INS.fullmatch(value) or ((m := REPEATED.fullmatch(value)) and m[1].startswith(m[2])):
        return False
    in_runs, run, last = 0, 1, None
    for a, b in zip(value, value[1:] + "\0"):
        step = ord(b) - ord(a)
        if step == last or run == 1 and abs(step) <= 1:
            run += 1
        else:
            in_runs += run if run >= 4 else 0
            run = 2 if abs(step) <= 1 else 1
        last = step if abs(step) <= 1 else None
    return 4 * in_runs < 3 * len(value)


def find_candidates(text: str) -> list[dict]:
    """Candidate spans in code points, ends exclusive, by start and kind; with the value's own span."""
    lowered = None
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(_COMPILED.items()):
        if kind == "assign":
            lowered = text.lower()
            if not any(word in lowered for word in ASSIGN_WORDS):
                continue
        for m in pattern.finditer(text):
            start, end = m.span(group)
            if end - start >= least:
                value = text[start:end]
                found.append((m.start(), order, {
                    "kind": kind, "start": m.start(), "end": m.end(), "value_start": start, "value_end": end,
                    "value_hash": hashlib.sha256(value.encode()).digest()[:16],
                    "random": looks_random(value)}))
    return [c for _, _, c in sorted(found, key=lambda x: x[:2])]


def scan_candidates(docs: DataFrame, keep: list[Column]) -> DataFrame:
    """The columns ``keep`` of each document and its ``candidates``."""
    return map_texts(docs, keep,
                     "candidates array<struct<kind:string,start:bigint,end:bigint,value_start:bigint,"
                     "value_end:bigint,value_hash:binary,random:boolean>>",
                     lambda: lambda texts: [[find_candidates(t) for t in texts]])


def ownership(candidates: DataFrame) -> DataFrame:
    """``(value_hash, repositories, owners, live)`` of each value in
    ``candidates(repository, owner, value_hash, random)``. Occurrences are
    first reduced to one row per value, repository and owner, then per value
    and repository, so a value copied everywhere is counted in parts."""
    each = candidates.groupBy("value_hash", "repository", "owner").agg(F.max("random").alias("random"))
    by_repository = each.groupBy("value_hash", "repository").agg(
        F.count("*").alias("owners"), F.max("random").alias("random"))
    return by_repository.groupBy("value_hash").agg(
        F.count("*").alias("repositories"), F.sum("owners").alias("owners"),
        F.max("random").alias("random")).select(
        "value_hash", "repositories", "owners",
        (((F.col("repositories") < EXAMPLE_REPOSITORIES) | (F.col("owners") < EXAMPLE_OWNERS))
         & F.col("random")).alias("live"))


def scanned_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, source, candidates)`` of every document."""
    source = F.col("source") if "source" in docs.columns else F.lit(None).cast("string")
    return scan_candidates(docs, [F.col("doc_id"), F.xxhash64(whole_text()).alias("text_hash"), source.alias("source")])


def judged_candidates(scanned: DataFrame) -> DataFrame:
    """One row per candidate of ``scanned_documents`` with ``owner`` and ``live``.

    The source stands for the repository and the document for the owner; rows that
    share an id but not the text are documents of their own.
    """
    owner = F.struct("doc_id", "text_hash").alias("owner")
    each = (scanned.select(owner, F.col("source").alias("repository"), F.explode("candidates").alias("c")).distinct()
            .select("owner", "repository", "c.*"))
    # values are few next to documents: each is there once per share, so that no value's holders meet in one task
    shares = F.explode(F.sequence(F.lit(0), F.lit(HOLDER_SHARES - 1))).alias("share")
    return each.withColumn("share", F.pmod(F.hash("owner"), F.lit(HOLDER_SHARES))).join(
        ownership(each).select("*", shares), ["value_hash", "share"]).drop("share")


def _of(owner: str, doc: str = "") -> Column:
    """Whether a document is the one of ``owner``."""
    return F.col(f"{doc}doc_id").eqNullSafe(F.col(f"{owner}.doc_id")) & (
        (F.xxhash64(whole_text(f"{doc}text")) if doc else F.col("text_hash")) == F.col(f"{owner}.text_hash"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Every document with its candidate spans and how many are live or examples.

    ``base_sha256`` digests the spans of the three base kinds. NULL and empty
    texts have no spans; repeated rows get equal results.
    """
    scanned = cut_lineage(scanned_documents(docs))
    counts = (judged_candidates(scanned).groupBy(F.col("owner"))
              .agg(F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_examples")))
    spelled = lambda spans: F.array_join(
        F.transform(spans, lambda c: F.concat_ws(":", c["kind"], c["start"], c["end"])), ",")
    base = F.filter("candidates", lambda c: c["kind"].isin(*BASE_KINDS))
    number = lambda kind: F.size(F.filter("candidates", lambda c: c["kind"] == kind)).cast("bigint")
    return (scanned.join(counts, _of("owner"), "left").select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(spelled(base), 256).alias("base_sha256"), spelled(F.col("candidates")).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_examples", F.lit(0)).alias("n_examples")))


def redact_live_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the value of every live credential replaced by a placeholder.

    Copied examples stay. No row is dropped, and ``n_chars`` follows the text.
    """
    scanned = cut_lineage(scanned_documents(docs).where(F.size("candidates") > 0))
    span = F.struct(F.col("value_end").alias("end"), (-F.col("value_start")).alias("minus_start"))
    live = (judged_candidates(scanned).where("live").groupBy("owner")
            .agg(F.sort_array(F.collect_set(span), asc=False).alias("spans")))

    # from the last span to the first; where two overlap, the earlier one ends at the later
    def cut(state: Column, s: Column) -> Column:
        start, end = -s["minus_start"], F.least(s["end"], state["limit"])
        shorter = F.concat(F.substring(state["text"], F.lit(1), start.cast("int")), F.lit(PLACEHOLDER),
                           F.substring(state["text"], (end + 1).cast("int"), F.char_length(state["text"])))
        return F.when(start < end, F.struct(shorter.alias("text"), start.alias("limit"))).otherwise(state)

    d = docs.alias("d")
    joined = d.join(live.alias("s"), _of("s.owner", "d."), "left")
    begin = F.struct(F.col("d.text").alias("text"), F.lit(1 << 62).cast("bigint").alias("limit"))
    text = F.when(F.col("s.spans").isNull(), F.col("d.text")).otherwise(
        F.aggregate("s.spans", begin, cut, lambda state: state["text"]))
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("s.spans").isNull(), F.col("d.n_chars")).otherwise(
            F.char_length(text)).cast(docs.schema["n_chars"].dataType)
    return joined.select(*[new[c].alias(c) if c in new else F.col(f"d.`{c}`") for c in docs.columns])


def corpus_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secret report of the whole ``documents`` table."""
    return secret_report(corpus_table(spark, folder, "documents"))
