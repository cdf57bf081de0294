"""Document fingerprints by I-Match with several lexicons.

Terms that are in very many or very few documents say little about which text this is,
or change with every slip. The lexicon is what lies between: terms within a band of
document frequency. A text's distinct lexicon terms are dealt out at random to many
small lexicons, and the sorted terms of each are hashed. An edit changes only the hashes
of the lexicons that hold a changed term.

The small lexicons come in three sizes, so that a note and a book both find some in which
they have a term or two: with more, any edit would change every hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scour.llm.expressions import let
from scour.sources.sinks import shared_scratch

LEXICONS = 32
#: Shares of the terms, as powers of two, that the lexicons of each size divide up.
THINNED_BITS = (0, 3, 6)


def terms(text: Column) -> Column:
    """Hashes of the distinct words (runs of letters and digits, in lower case)."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.array_remove(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))), F.xxhash64(F.lit("")))


def lexicon(docs: DataFrame, text: str, least_share: float, most_share: float) -> list[int]:
    """Terms found in ``least_share`` to ``most_share`` of all documents.

    A term in the share s of documents takes s of their distinct terms, so the lexicon
    has at most (distinct terms of a mean document) / ``least_share`` entries, however
    many documents there are.
    """
    n = docs.count()
    counts = docs.select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").count()
    band = counts.where((F.col("count") >= max(2, least_share * n)) & (F.col("count") <= most_share * n))
    return sorted(r.term for r in band.select("term").collect())


def _thinned(kept: Column, bits: int) -> Column:
    """The terms, one in 2**bits, whose hash has only zeros above the bits that tell its lexicon."""
    return F.filter(kept, lambda t: t.bitwiseAND(F.lit(((1 << bits) - 1) << 8)) == 0) if bits else kept


def _dealt(some: Column) -> Column:
    """For each small lexicon, the terms that are in it."""
    lexicons = F.sequence(F.lit(0), F.lit(LEXICONS - 1))
    return F.transform(lexicons, lambda k: F.filter(some, lambda t: t.bitwiseAND(F.lit(LEXICONS - 1)) == k))


def _hashes(kept: Column) -> Column:
    """One hash for each small lexicon, 0 where the text has none of its terms."""
    each = lambda dealt: F.transform(dealt, lambda x: F.when(F.size(x) == 0, 0).otherwise(F.hash(x)))
    sizes = lambda terms: F.concat(*(let(_thinned(terms, bits), lambda some: each(_dealt(some))) for bits in THINNED_BITS))
    return let(kept, sizes)


def add_fingerprint(docs: DataFrame, text: str, name: str, band: list[int], least_terms: int) -> DataFrame:
    """``docs`` with the array of hashes of ``text`` as column ``name``.

    A text with fewer than ``least_terms`` terms in the band keeps all its terms."""
    own = docs.withColumn("_terms", terms(F.col(text)))
    own = own.withColumn("_band", F.expr(f"filter(_terms, t -> t IN ({', '.join(map(str, band)) or 'NULL'}))"))
    own = own.withColumn("_kept", F.array_sort(F.when(F.size("_band") >= least_terms, F.col("_band")).otherwise(F.col("_terms"))))
    return own.withColumn(name, _hashes(F.col("_kept"))).drop("_terms", "_band", "_kept")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes, 0 to 1, at the lexicon size where it is highest.

    Lexicons of which neither text has a term don't count; with fewer than four others
    they count as four. Equal fingerprints have 1."""
    shares = []
    for i in range(len(THINNED_BITS)):
        x, y = (F.slice(c, i * LEXICONS + 1, LEXICONS) for c in (a, b))
        same = F.zip_with(x, y, lambda p, q: F.when((p == 0) & (q == 0), 0).when(p == q, 2).otherwise(1))
        equal, any_term = F.size(F.filter(same, lambda s: s == 2)), F.size(F.filter(same, lambda s: s > 0))
        shares.append(equal / F.greatest(any_term, F.lit(4)))
    return F.when(a == b, 1.0).otherwise(F.greatest(*shares))


def following(docs: DataFrame) -> DataFrame:
    """For each (doc_id, _tie), the next one in descending order as (_next_id, _next_tie).

    The order is cut into ranges of rows; each range is ordered by one task, and only
    their first rows meet to find what follows a range's last row."""
    w = [F.desc_nulls_last("doc_id"), F.col("_tie")]
    rows = docs.select("doc_id", "_tie", "_third").distinct()
    rows = rows.repartitionByRange(*w).withColumn("_part", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_part").orderBy(*w)
    here = F.struct("doc_id", "_tie")
    rows = rows.withColumns({"_next": F.lead(here).over(inside), "_n": F.row_number().over(inside)})
    heads = rows.where(F.col("_n") == 1).select("_part", here.alias("_head"))
    parts = Window.orderBy("_part")
    every = parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = heads.select("_part", F.coalesce(F.lead("_head").over(parts), F.first("_head").over(every)).alias("_after"))
    rows = rows.join(after, "_part").withColumn("_next", F.coalesce("_next", "_after"))
    return rows.select("doc_id", "_tie", "_third", F.col("_next.doc_id").alias("_next_id"), F.col("_next._tie").alias("_next_tie"))


def fingerprint_with_edit(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    least_share: float = 0.005,
    most_share: float = 0.1,
    least_terms: int = 8,
) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    In the edited copy, the last third of the code points is replaced by as many (or all)
    from the start of the next document in descending order of ``doc_id``; the first
    follows the last. Returns ``doc_id``, ``n_chars``, ``edited`` (the text), ``hashes``,
    ``edited_hashes``, and ``near_edited`` and ``near_next``, the likeness (0 to 1) to
    the edited copy and to the next document. One row per input row: null texts are
    empty, null ids come last, repeated ids are ordered by a hash of their text, and
    repeated rows count as one document in the order. Other columns are ignored.
    """
    shared_scratch(docs.sparkSession)
    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    band = lexicon(own, "text", least_share, most_share)
    own = own.withColumn("_tie", F.xxhash64("text"))
    order = following(own.withColumn("_third", F.floor(F.length("text") / 3)))
    # both joins below deal out the same columns by the same names, and fingerprints are taken after them, so
    # the texts are shuffled once
    own = own.select("doc_id", "_tie", "text")
    given = order.alias("o").join(own.alias("s"), F.expr("o._next_id <=> s.doc_id AND o._next_tie = s._tie"))
    given = given.select(F.col("o.doc_id").alias("_id"), F.col("o._tie").alias("_id_tie"), "_third", F.col("s.text").alias("_t"))
    given = add_fingerprint(given, "_t", "_next_hashes", band, least_terms)
    given = given.withColumn("_start", F.substr("_t", F.lit(1), F.col("_third").cast("int"))).drop("_t", "_third")
    given = given.dropDuplicates(["_id", "_id_tie"])
    both = own.join(given, F.expr("doc_id <=> _id AND _tie = _id_tie")).withColumn("n_chars", F.length("text").cast("bigint"))
    both = add_fingerprint(both, "text", "hashes", band, least_terms)
    left = (F.col("n_chars") - F.floor(F.col("n_chars") / 3)).cast("int")
    both = both.withColumn("edited", F.concat(F.substr("text", F.lit(1), left), "_start")).drop("text", "_start")
    both = add_fingerprint(both, "edited", "edited_hashes", band, least_terms)
    return both.select(
        "doc_id", "n_chars", "edited", "hashes", "edited_hashes",
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("_next_hashes")).alias("near_next"),
    )
