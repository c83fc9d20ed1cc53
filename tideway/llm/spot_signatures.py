"""Document fingerprints from spots: content words that follow common words.

Common words are spread evenly through running text and rare in navigation,
lists and notices. Where one stands before content words it anchors a chain of
two of them. The set of a text's chains is its fingerprint, and the Jaccard
likeness of two sets that of their texts. Everything here is column
expressions, joins and aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideway.llm.texts import corpus_table, whole_text
from tideway.operators.scan import cut_lineage

#: Common words of English, German, French and Spanish that anchor a chain.
ANCHORS = (
    "a an and are as at be but by for from has have he in is it not of on or that the they this to was were will with "
    "als auch auf das dem den der des die ein eine er es für ist mit nicht sich sie und von zu "
    "ce dans de du elle en est et il la le les ne pas plus pour qui que sur un une "
    "al como con del el esta la las lo los no para por se su una y"
).split()
#: One content word in this many starts a chain without an anchor before it.
SPARSE = 8
THRESHOLD = 0.8
#: Ranges of ids for each partition, so that partitions fill evenly.
RANGES = 8


def spot_signatures(text: Column) -> Column:
    """Sorted distinct 32-bit hashes of the anchored chains of ``text``.

    Case and signs don't count. So that tables and lists without common words
    have fingerprints too, the start of a text also anchors a chain, as does every
    word whose hash is divisible by ``SPARSE``. Texts without content words have
    the empty set.
    """
    anchor = lambda word: word.isin(*sorted(set(ANCHORS)))
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    # a one-element array names a value that the function of it reads many times
    def named(value: Column, function) -> Column:
        return F.transform(F.array(value), function)[0]

    def content(ws: Column) -> Column:
        before = lambda i: F.when(i == 0, F.lit("")).otherwise(F.get(ws, i - 1))
        marked = F.transform(ws, lambda w, i: F.when(~anchor(w), F.when(
            (i == 0) | anchor(before(i)) | (F.hash(w) % SPARSE == 0), F.concat(F.lit(" "), w)).otherwise(w)))
        return F.filter(marked, lambda w: w.isNotNull())

    def chains(ws: Column) -> Column:
        hashed = F.transform(ws, lambda w, i: F.when(F.instr(w, " ") > 0, F.hash(F.ltrim(w), F.ltrim(F.get(ws, i + 1)))))
        return F.sort_array(F.array_distinct(F.filter(hashed, lambda h: h.isNotNull())))

    return named(named(words, content), chains)


def spelled(signatures: Column) -> Column:
    """A fingerprint as text: its numbers in ascending order."""
    return F.array_join(signatures.cast("array<string>"), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two signature sets; 1 for two empty ones."""
    common = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - common
    return F.when(union == 0, 1.0).otherwise(common / union)


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """``(members, pairs)``: each document with the smallest id of equal
    fingerprints, and the pairs ``(a, b, likeness)`` of such ids at ``threshold`` or more.

    Sets are partitioned by length so that similar ones lie in the same or the
    next partition. In each, sets meet under the rarest of their signatures: so
    many that similar sets share one. A pair is compared once, after its lengths
    and the places of the shared signature leave it a chance.
    """
    known = docs.where(F.col("doc_id").isNotNull()).select("doc_id", spot_signatures(whole_text()).alias("signatures"))
    known = cut_lineage(known)
    members = known.select("doc_id", F.min("doc_id").over(Window.partitionBy(F.xxhash64("signatures"), "signatures"))
                           .alias("class_id"))
    classes = known.groupBy("signatures").agg(F.min("doc_id").alias("id")).where(F.size("signatures") > 0)
    each = classes.select("id", F.size("signatures").alias("length"), F.explode("signatures").alias("signature"))
    rarity = each.groupBy("signature").agg(F.count("*").alias("sets")).where("sets > 1")
    ranked = (each.join(rarity, "signature", "left")
              .withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy(
                  F.coalesce("sets", F.lit(1)), "signature"))))
    prefix = cut_lineage(ranked.where(F.col("sets").isNotNull() & (
        F.col("place") <= F.col("length") - F.ceil(F.col("length") * threshold - 1e-9) + 1))
        .withColumn("part", F.floor(F.log("length") / F.lit(-math.log(threshold)) + 1e-9)))
    a = prefix.select(*[F.col(c).alias(f"a_{c}") for c in prefix.columns], F.explode(
        F.array("part", F.col("part") + 1)).alias("meets"))
    shorter = (F.col("a_length") < F.col("length")) | ((F.col("a_length") == F.col("length")) & (F.col("a_id") < F.col("id")))
    least = F.lit(threshold / (1 + threshold)) * (F.col("a_length") + F.col("length")) - 1e-9
    most_common = F.least(F.col("a_length") - F.col("a_place"), F.col("length") - F.col("place")) + F.least("a_place", "place")
    met = (a.join(prefix, (F.col("a_signature") == F.col("signature")) & (F.col("meets") == F.col("part")))
           .where(shorter & (F.col("a_length") >= F.col("length") * threshold - 1e-9) & (most_common >= least))
           .select(F.col("a_id").alias("a"), F.col("id").alias("b")).distinct())
    sets = lambda name: classes.select(F.col("id").alias(name), F.col("signatures").alias(f"{name}_set"))
    pairs = (met.join(sets("a"), "a").join(sets("b"), "b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                     likeness(F.col("a_set"), F.col("b_set")).alias("likeness"))
             .where(F.col("likeness") >= threshold))
    return members, pairs


def with_next_document(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, own, next_text, next_own)``: each document's text and
    signatures beside those of the one that follows by ``doc_id``; the first follows the last.

    Ids are cut into ranges of equal size, some for each partition of a shuffle.
    Each range also gets the first row of the range after it, so the texts are
    shuffled once and no task sorts them all.
    """
    position = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63)))
    rows = docs.select("doc_id", whole_text().alias("text"), position.alias("position"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = partitions * RANGES
    cuts = rows.agg(F.percentile_approx("position", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0]
    cuts = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<bigint>")
    ranged = rows.withColumn("part", F.size(F.filter(cuts, lambda c: c < F.col("position"))))
    firsts = sorted(tuple(r) for r in ranged.groupBy("part").agg(F.min("position").alias("first")).collect())
    starts = F.array(*[F.lit(first) for _, first in firsts]).cast("array<bigint>")
    before = F.array(*[F.lit(part) for part, _ in firsts[-1:] + firsts[:-1]]).cast("array<int>")
    copies = F.when(F.array_contains(starts, F.col("position")),
                    F.get(before, (F.array_position(starts, F.col("position")) - 1).cast("int")))
    places = F.array(F.struct(F.lit(False).alias("copy"), F.col("part").alias("part")),
                     F.struct(F.lit(True).alias("copy"), copies.alias("part")))
    dealt = (ranged.select("doc_id", "text", "position", F.explode(places).alias("p"))
             .where("p.part is not null").select("doc_id", "text", "position", "p.*").repartition(partitions, "part")
             .withColumn("own", spot_signatures(F.col("text"))))
    following = Window.partitionBy("part").orderBy("copy", "position", "text")
    return (dealt.select("*", F.lead("text").over(following).alias("next_text"),
                         F.lead("own").over(following).alias("next_own"))
            .where(~F.col("copy")).select("doc_id", "text", "own", "next_text", "next_own"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How fingerprints take an edit: each document's beside that of an edited text.

    The edit replaces the last quarter of a text by the start of the next
    document. ``near_edited`` is the likeness to the edited text and
    ``near_next`` that to the next document. NULL texts count as empty, and rows
    of equal id follow each other by text.
    """
    quarter = F.floor(F.char_length("text") / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.char_length("text") - quarter),
                      F.substring(F.col("next_text"), F.lit(1), quarter))
    texts = with_next_document(docs).withColumn("edited", edited)
    sets = texts.select(
        "doc_id", F.char_length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "own", spot_signatures(F.col("edited")).alias("changed"), "next_own")
    return sets.select(
        "doc_id", "n_chars", "edited_sha256", spelled(F.col("own")).alias("fingerprint"),
        spelled(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"))


def corpus_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table, before and after an edit."""
    return edited_fingerprints(corpus_table(spark, folder, "documents"))
