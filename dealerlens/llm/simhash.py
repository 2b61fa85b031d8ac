"""SimHash fingerprints of texts and the search for fingerprints that lie close together.

Everything here is DataFrame functions.  The terms of a text are its pairs of
neighbouring words, lower-cased.  A term votes with the length of its two
words, so pairs of short function words count little.  Each bit of the
fingerprint is the sign of the votes on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlens.llm.ranks import number_rows
from dealerlens.session import cut_lineage

BITS = 128
_HASHES = BITS // 64
# Two votes are summed in one long: bit k in the lower half, bit k + 32 in the upper.
_PAIR = (1 << 32) | 1
_MAX_WEIGHT = 31


def _terms(words: Column) -> Column:
    """Each word with the next one, as a hash and a weight."""
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda word, after: F.struct(
        F.xxhash64(word, after).alias("h"),
        F.least(F.length(word) + F.coalesce(F.length(after), F.lit(0)), F.lit(_MAX_WEIGHT)).cast("long").alias("weight")))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per distinct ``keys`` with ``fingerprint``: 32 hexadecimal digits, 128 bits.

    Equal texts have equal fingerprints.  A null, empty or blank text has the
    fingerprint of all zeros.  The votes of a text are summed where its row is
    read, and 64 sums a text are shuffled.  ``keys`` should be numbers.
    """
    words = F.filter(F.split(F.lower(F.col(text)), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    voted = (texts.select(*keys, words.alias("_words")).select(*keys, F.explode_outer(_terms(F.col("_words"))).alias("_t"))
             .select(*keys, F.col("_t.weight").alias("_w"), F.col("_t.h").alias("_h0")))
    for n in range(1, _HASHES):
        voted = voted.withColumn(f"_h{n}", F.xxhash64(f"_h{n - 1}"))
    sums = [F.sum(F.shiftrightunsigned(f"_h{n}", k).bitwiseAND(F.lit(_PAIR)) * F.col("_w")).alias(f"_v{n}_{k}")
            for n in range(_HASHES) for k in range(32)]
    votes = voted.groupBy(*keys).agg(F.sum("_w").alias("_all"), *sums)

    def bits(n: int) -> Column:
        out = F.lit(0).cast("long")
        for k in range(32):
            both = F.col(f"_v{n}_{k}")
            for half, votes_for in ((k, both.bitwiseAND(F.lit(0xFFFFFFFF))), (k + 32, F.shiftrightunsigned(both, 32))):
                mark = F.lit((1 << half) - (1 << 64 if half == 63 else 0))
                out = out.bitwiseOR(F.when(votes_for * 2 > F.col("_all"), mark).otherwise(F.lit(0)))
        return out

    digits = F.concat(*[F.lpad(F.hex(bits(n)), 16, "0") for n in range(_HASHES)])
    return votes.select(*keys, F.lower(digits).alias("fingerprint"))


def _word(fingerprint: Column, n: int) -> Column:
    return F.conv(F.substring(fingerprint, 16 * n + 1, 16), 16, -10).cast("long")


def distance(left: Column, right: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return sum((F.bit_count(_word(left, n).bitwiseXOR(_word(right, n))) for n in range(_HASHES)), F.lit(0))


def likeness(left: Column, right: Column) -> Column:
    """The share of bits that two fingerprints have in common, 0 to 1."""
    return 1 - distance(left, right) / F.lit(float(BITS))


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 7) -> DataFrame:
    """All pairs of different fingerprints, one from each side, that differ in ``radius`` bits at most.

    Both sides have a column ``fingerprint``; equal ones are searched for once.
    The bits are cut into ``radius + 1`` blocks, so two such fingerprints agree
    in one block at least.  There is a table for each block, which moves that
    block to the front as the join key; every match is then measured in full.
    Returns ``fingerprint``, ``near_fingerprint`` and ``distance``.
    """
    if not 0 <= radius < BITS // 4:
        raise ValueError(f"radius must be from 0 to {BITS // 4 - 1}")
    digits, blocks = BITS // 4, radius + 1
    cuts = [digits * b // blocks for b in range(blocks + 1)]

    def tables(df: DataFrame, column: str) -> DataFrame:
        prints_once = df.select(F.col("fingerprint").alias(column)).where(F.col(column).isNotNull()).distinct()
        return prints_once.select(column, F.posexplode(F.array(*[
            F.substring(column, a + 1, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])).alias("_block", "_front"))

    return (tables(queries, "fingerprint").join(tables(prints, "near_fingerprint"), ["_block", "_front"])
            .where(F.col("fingerprint") != F.col("near_fingerprint"))
            .withColumn("distance", distance(F.col("fingerprint"), F.col("near_fingerprint")))
            .where(F.col("distance") <= radius)
            .select("fingerprint", "near_fingerprint", "distance").distinct())


def fingerprint_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and a version of it whose second half comes from its neighbour.

    The neighbour is the next document in descending ``doc_id``; after the last
    comes the first.  Of a text of n code points the last n // 2 are replaced by
    the first as many of the neighbour's text, or by all of it where it is
    shorter.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and how alike the fingerprint is to
    the edited text's (``near_edited``) and to the neighbour's (``near_next``).

    A null text counts as empty.  A null id comes last in the order.  Rows equal
    in id and text are one document and give one row; where texts share an id,
    the smallest of them serves as the neighbour.  Other columns are ignored.
    """
    lowest = F.lit(-(1 << 63))
    docs = documents.select(F.coalesce(F.col("doc_id").cast("long"), lowest).alias("key"),
                            F.coalesce(F.col("text"), F.lit("")).alias("text"))
    ranked = number_rows(docs.groupBy("key").agg(F.max(F.length("text")).alias("longest")),
                         [F.col("key").desc()], "at")
    ranked = cut_lineage(ranked, "neighbours")
    total = ranked.count()
    giver = ranked.select(F.col("key").alias("giver"), F.pmod(F.col("at") - 1, F.lit(max(total, 1))).alias("at"))
    following = cut_lineage(ranked.join(giver, "at").select("key", "giver", F.expr("longest div 2").alias("take")), "following")

    ends = (docs.join(following.select(F.col("giver").alias("key"), F.col("key").alias("taker"), "take"), "key")
            .groupBy("taker").agg(F.min(F.expr("left(text, cast(take as int))")).alias("ending")))
    half = F.expr("cast(length(text) div 2 as int)")
    edited = (docs.join(ends, docs["key"] == ends["taker"])
              .select("key", "text", F.length("text").cast("long").alias("n_chars"),
                      F.concat(F.expr("left(text, length(text) - cast(length(text) div 2 as int))"),
                               F.left(F.col("ending"), half)).alias("edited")))
    sha = F.sha2("edited", 256)
    parts = [F.conv(F.substring(sha, 16 * n + 1, 16), 16, -10).cast("long").alias(f"sha{n}") for n in range(4)]
    both = (edited.select("key", "n_chars", F.xxhash64("text").alias("same"), *parts,
                          F.posexplode(F.array("text", "edited")).alias("version", "text")))
    keys = ["key", "n_chars", "same", *[f"sha{n}" for n in range(4)]]
    versions = fingerprints(both, [*keys, "version"])
    one = lambda version: F.max(F.when(F.col("version") == version, F.col("fingerprint")))
    marked = cut_lineage(versions.groupBy(*keys).agg(one(0).alias("fingerprint"), one(1).alias("edited_fingerprint")),
                         "fingerprints")
    neighbours = (marked.groupBy(F.col("key").alias("giver")).agg(F.min("fingerprint").alias("next_fingerprint"))
                  .join(following, "giver").select("key", "next_fingerprint"))
    return marked.join(neighbours, "key").select(
        F.when(F.col("key") != lowest, F.col("key")).alias("doc_id"), "n_chars",
        F.lower(F.concat(*[F.lpad(F.hex(f"sha{n}"), 16, "0") for n in range(4)])).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
