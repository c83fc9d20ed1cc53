"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per position of the 64-bit hashes of a text's
word shingles, set where most hashes have it set. Texts whose fingerprints
differ in at most two bits are near-duplicates.

Fingerprints are cut into segments laid on a ring. If two fingerprints
differ in ``d`` bits over ``m`` segments, some segment starts a chain in
which every first ``l`` segments differ in at most ``l * d / m`` bits. The
first few segments of that chain must therefore be equal, and serve as the
key candidates meet under; longer chains are held to their budgets before
the whole fingerprints are compared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.components import connected_components
from tideway.llm.texts import corpus_table, map_texts
from tideway.operators.scan import cut_lineage

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MOST_DIFFERING_BITS = 2
SEGMENTS = 7
#: Keys shared by more fingerprints than this are resolved without comparing pairs.
CROWDED = 64


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text, as a signed 64-bit number; 0 for a text without words."""
    import xxhash

    tokens = text.encode().lower().split()
    if len(tokens) > words:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False))
        count = len(tokens) - words + 1
    else:
        shingles, count = [b" ".join(tokens)] * bool(tokens), int(bool(tokens))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for first in range(0, count, 1 << 16):
        block = hashes[first:first + (1 << 16)].astype(">u8").view(np.uint8)
        ones += np.unpackbits(block).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document; NULL texts count as empty."""
    return map_texts(docs, [F.col("doc_id")], "fingerprint bigint",
                     lambda: lambda texts: [[fingerprint(t, words) for t in texts]])


def near_duplicate_groups(prints: DataFrame, most_bits: int = MOST_DIFFERING_BITS,
                          segments: int = SEGMENTS, crowded: int = CROWDED) -> DataFrame:
    """``(fingerprint, component_id)``: each distinct fingerprint of
    ``prints(doc_id, fingerprint)`` with the smallest ``doc_id`` reachable over
    links of at most ``most_bits`` (1 or 2) differing bits. NULL ids take no
    part; a fingerprint that only they have gets a NULL component.
    """
    if not 1 <= most_bits <= 2 or segments <= most_bits:
        raise ValueError("links take 1 or 2 differing bits and more segments than bits")
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    links = _links(distinct.where(F.col("doc_id").isNotNull()), most_bits, segments, crowded)
    groups = connected_components(links)
    return (distinct.join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")))


def _links(distinct: DataFrame, most_bits: int, segments: int, crowded: int) -> DataFrame:
    """Links ``(a, b)`` between document ids that connect whatever is within ``most_bits``."""
    equal = max(length for length in range(1, segments) if length * most_bits < segments)
    keys = F.array(*[F.struct(F.lit(i).alias("start"),
                              F.col("fingerprint").bitwiseAND(F.lit(_chain(i, equal, segments))).alias("key"))
                     for i in range(segments)])
    keyed = distinct.select(F.explode(keys).alias("k"), "fingerprint", "doc_id").select("k.*", "fingerprint", "doc_id")
    shared = keyed.groupBy("start", "key").agg(F.count("*").alias("members")).where("members > 1")
    meeting = cut_lineage(keyed.join(shared, ["start", "key"]))

    few = (meeting.where(F.col("members") <= crowded).groupBy("start", "key")
           .agg(F.collect_list(F.struct("fingerprint", "doc_id")).alias("others"))
           .select("start", "others", F.explode("others").alias("one"))
           .select("start", "one", F.explode("others").alias("other"))
           .where("one.fingerprint < other.fingerprint"))
    differing = F.col("one.fingerprint").bitwiseXOR(F.col("other.fingerprint"))
    within = few.where(_chains_within(differing, most_bits, segments))
    pairs = within.select(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b"))
    return pairs.unionByName(_crowded_links(meeting.where(F.col("members") > crowded), most_bits)).distinct()


def _chains_within(differing: Column, most_bits: int, segments: int) -> Column:
    """Every chain from the key's start keeps its budget. A budget grows by one
    bit every few segments, so the longest chain of each budget decides."""
    kept = F.lit(True)
    for budget in range(1, most_bits + 1):
        length = max(n for n in range(1, segments + 1) if n * most_bits // segments <= budget)
        chains = F.array(*[F.lit(_chain(i, length, segments)) for i in range(segments)])
        kept = kept & (F.bit_count(differing.bitwiseAND(F.get(chains, F.col("start")))) <= budget)
    return kept


def _crowded_links(members: DataFrame, most_bits: int) -> DataFrame:
    """Links among fingerprints of crowded keys, without comparing pairs.

    Two fingerprints differ in at most two bits exactly if one value is within
    one bit of both (for one bit: if clearing some bit makes them equal). Each
    lists those values and links to the smallest id listed under the same one.
    At most 65 fingerprints can share a value, however crowded the key.
    """
    bits = F.array(*[F.lit(_signed(1 << i)) for i in range(BITS)])
    own = members.select("fingerprint", "doc_id").distinct()
    if most_bits == 2:
        near = F.concat(F.array("fingerprint"), F.transform(bits, lambda b: F.col("fingerprint").bitwiseXOR(b)))
        listed = own.select("doc_id", F.explode(near).alias("value"), F.lit(0).alias("bit"))
    else:
        cleared = F.transform(bits, lambda b: F.col("fingerprint").bitwiseAND(F.bitwise_not(b)))
        listed = own.select("doc_id", F.posexplode(cleared).alias("bit", "value"))
    return (listed.groupBy("value", "bit").agg(F.collect_set("doc_id").alias("ids")).where(F.size("ids") > 1)
            .select(F.explode("ids").alias("a"), F.array_min("ids").alias("b")).where("a != b"))


def _chain(start: int, length: int, segments: int) -> int:
    """Mask of ``length`` segments on the ring from segment ``start``."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    mask = 0
    for i in range(start, start + length):
        low, high = edges[i % segments], edges[i % segments + 1]
        mask |= (1 << high) - (1 << low)
    return _signed(mask)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_duplicate_documents(docs: DataFrame) -> DataFrame:
    """Every document with its fingerprint in hex and its group's smallest id.

    Repeated rows get equal results; texts without words share fingerprint
    zero and so one group. An empty table gives an empty result.
    """
    prints = cut_lineage(fingerprints(docs))
    groups = near_duplicate_groups(prints)
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Of repeated rows one stays. Rows without an id are compared by text alone:
    one of each text stays.
    """
    found = near_duplicate_documents(docs.select("doc_id", "text"))
    surplus = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    stay = docs.join(surplus, "doc_id", "left_anti")
    nameless = "text_without_id"
    while nameless in docs.columns:
        nameless += "_"
    return (stay.withColumn(nameless, F.when(F.col("doc_id").isNull(), F.xxhash64("text")))
            .dropDuplicates(["doc_id", nameless]).select(*[stay[c] for c in docs.columns]))


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_documents(corpus_table(spark, folder, "documents"))
