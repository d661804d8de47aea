"""Fingerprint texts with invertible Bloom lookup sketches and compare versions.

A text is cut into paragraphs of a few words, and these into a set of digests.
A sketch has three rows of cells, and each digest falls into one cell of every
row; a cell holds how many digests it got and their exclusive or. Sketches of
two versions subtract cell by cell, so what both share cancels. A cell left with
a single digest reveals it; taking that digest out of its other cells reveals
more, until the difference is known. Where that fails, the sketch is made again
with more cells.

Versions with many differences are sketched in several blocks. Their number
follows from an estimate of the difference, not from the length of the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gambit.session import written
from gambit.sources.tables import read_table

#: A paragraph ends with a word that ends like this, or after twelve words. Where it
#: ends depends on its own words only, so an insertion changes the paragraphs around it alone.
PARAGRAPH = r"(?:\S{1,40}+(?<![.,;:!?dy])\s++(?=\S)){0,11}+\S{1,40}+"
#: Rows of a sketch, and cells of a row at each attempt after the first.
ROWS, ROW_CELLS = 3, (8, 32, 128, 512, 2048, 8192, 65536)
#: Cells of a row in a text's fingerprint and in the first sketch of a block; a power of two.
FIRST_CELLS = 4
#: Differing digests for which a block is laid out, and one in how many digests is compared to estimate them.
BLOCK_DIGESTS, SAMPLED = 2, 4
#: Times that the cells are searched for single digests.
PEELINGS = 5
#: Low bits of a digest that check the others.
CHECK = 0xFFFF

_DIGESTS = "array<struct<digest:bigint,sign:int>>"


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs, each with a checksum in its low bits."""
    pieces = F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(F.transform(pieces, lambda p: F.xxhash64(p)), _checked))


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once, however often ``then`` names it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _checked(h: Column) -> Column:
    upper = h.bitwiseAND(F.lit(~CHECK))
    return upper.bitwiseOR(F.xxhash64(upper).bitwiseAND(F.lit(CHECK)))


def _signed(digests: Column, sign: int) -> Column:
    return F.transform(digests, lambda d: F.struct(d.alias("digest"), F.lit(sign).alias("sign")))


def _placed(digests: Column, width: Column) -> Column:
    """Signed digests with the number of their cell in every row; each row looks at 16 bits of its own."""
    last = (width - 1).cast("long")
    cells = lambda h: [F.call_function("shiftrightunsigned", h, F.lit(16 * r + 16)).bitwiseAND(last).cast("int").alias(f"cell{r}") for r in range(ROWS)]
    return F.transform(digests, lambda d: F.struct(d["digest"].alias("digest"), d["sign"].alias("sign"), *cells(d["digest"])))


def _add(cell: Column, placed: Column, row: int, number: Column, times: int) -> Column:
    """A cell with the digests that fall into it put in, or taken out with ``times`` -1."""
    return F.aggregate(placed, cell, lambda c, d: F.when(d[f"cell{row}"] != number, c).otherwise(F.struct(
        (c["n"] + d["sign"] * times).alias("n"), c["x"].bitwiseXOR(d["digest"]).alias("x"))))


def sketch(digests: Column, width: Column) -> Column:
    """Rows of cells (count and exclusive or) of signed digests, ``width`` in each; a power of two up to 2**16."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("x"))
    return _with(_placed(digests, width), lambda p: F.struct(*[
        F.transform(F.sequence(F.lit(0), width - 1), lambda i: _add(empty, p, r, i, 1)).alias(f"row{r}") for r in range(ROWS)]))


def _cells(rows: Column) -> Column:
    return F.concat(*[rows[f"row{r}"] for r in range(ROWS)])


def peel(rows: Column, width: Column) -> Column:
    """Struct of the digests that peeling ``found``, and whether that emptied all cells (``whole``)."""
    def step(state: Column, _: Column) -> Column:
        single = F.filter(_cells(state["rows"]), lambda c: (F.abs(c["n"]) == 1) & (_checked(c["x"]) == c["x"]))
        new = F.array_distinct(F.transform(single, lambda c: F.struct(c["x"].alias("digest"), c["n"].alias("sign"))))
        return F.when(state["over"], state).otherwise(_with(_placed(new, width), lambda s: F.when(
            F.size(s) == 0, F.struct(state["rows"].alias("rows"), state["found"].alias("found"), F.lit(True).alias("over"))).otherwise(F.struct(
                F.struct(*[F.transform(state["rows"][f"row{r}"], lambda c, i: _add(c, s, r, i, -1)).alias(f"row{r}") for r in range(ROWS)]).alias("rows"),
                F.concat(state["found"], F.transform(s, lambda d: F.struct(d["digest"].alias("digest"), d["sign"].alias("sign")))).alias("found"),
                F.lit(False).alias("over")))))

    start = F.struct(rows.alias("rows"), F.array().cast(_DIGESTS).alias("found"), F.lit(False).alias("over"))
    # A mixed cell that passes the check gives a wrong digest, which is found again with the other sign.
    once = lambda found: F.size(F.array_distinct(F.transform(found, lambda d: d["digest"]))) == F.size(found)
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEELINGS)), start, step, lambda s: F.struct(s["found"].alias("found"), (
        F.forall(_cells(s["rows"]), lambda c: (c["n"] == 0) & (c["x"] == 0)) & once(s["found"])).alias("whole")))


def recover(digests: Column) -> Column:
    """The signed digests that do not cancel, peeled from a sketch that grows until it gives all of them."""
    def attempt(state: Column, width: Column) -> Column:
        return F.when(state["whole"], state).otherwise(peel(sketch(digests, width), width))

    start = F.struct(F.array().cast(_DIGESTS).alias("found"), F.lit(False).alias("whole"))
    return F.aggregate(F.array(*map(F.lit, ROW_CELLS)), start, attempt, lambda s: F.when(s["whole"], s["found"]))


_FIRST = [(f"n{r}{c}", f"x{r}{c}") for r in range(ROWS) for c in range(FIRST_CELLS)]


def _first_sketch() -> list[Column]:
    """Aggregates that sketch rows of ``digest`` and ``sign``.

    Each cell has a column for its count and one for its exclusive or. ``n`` and
    ``x`` are those of all digests, ``check`` is the exclusive or of their hashes.
    """
    cell = lambda r: F.call_function("shiftrightunsigned", F.col("digest"), F.lit(16 * r + 16)).bitwiseAND(F.lit(FIRST_CELLS - 1))
    here = [cell(r) == c for r in range(ROWS) for c in range(FIRST_CELLS)]
    none = F.lit(0).cast("long")
    xor = lambda c: F.coalesce(F.bit_xor(c), none)
    return [*(F.sum(F.when(h, F.col("sign")).otherwise(0)).alias(n) for h, (n, _) in zip(here, _FIRST)),
            *(xor(F.when(h, F.col("digest")).otherwise(none)).alias(x) for h, (_, x) in zip(here, _FIRST)),
            F.coalesce(F.sum("sign"), none).alias("n"), xor(F.col("digest")).alias("x"),
            xor(F.when(F.col("digest").isNotNull(), F.xxhash64("digest"))).alias("check")]


def _peel_first(sketches: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and the digests ``found`` in a first sketch, null where they do not explain all of it.

    Cells with a single digest reveal it. If one digest stays hidden, taking the
    others out of the sum of all digests leaves it.
    """
    nothing = F.array(F.lit(None).cast("long"))
    single = lambda sign: F.array_except(F.array(*[
        F.when((F.col(n) == sign) & (_checked(F.col(x)) == F.col(x)), F.col(x)) for n, x in _FIRST]), nothing)
    without = lambda start, digests, of: F.aggregate(digests, start, lambda s, d: s.bitwiseXOR(of(d)))
    left = lambda start, of: without(without(F.col(start), F.col("plus"), of), F.col("minus"), of).alias(f"{start}_left")
    peeled = sketches.select(*keep, "n", "x", "check", single(1).alias("plus"), single(-1).alias("minus")).select(
        *keep, "plus", "minus", (F.col("n") - F.size("plus") + F.size("minus")).cast("int").alias("n_left"),
        left("x", lambda d: d), left("check", F.xxhash64))
    found = F.concat(_signed(F.col("plus"), 1), _signed(F.col("minus"), -1))
    last = F.array(F.struct(F.col("x_left").alias("digest"), F.col("n_left").alias("sign")))
    known = F.array_contains("plus", F.col("x_left")) | F.array_contains("minus", F.col("x_left"))
    return peeled.select(*keep, F.when((F.col("n_left") == 0) & (F.col("x_left") == 0) & (F.col("check_left") == 0), found).when(
        (F.abs("n_left") == 1) & (F.xxhash64("x_left") == F.col("check_left")) & ~known, F.concat(found, last)).alias("found"))


def differences(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """The paragraph digests that differ between the two versions of each pair.

    ``pairs`` has ``keys`` and the digest arrays ``a`` and ``b``; rows with equal
    keys are copies. Returns the keys and ``differing``, an array of ``digest``
    and ``sign`` (1: only in a, -1: only in b). Rows that are already dealt out
    by one of the keys are not shuffled again.
    """
    sample = lambda c: F.filter(c, lambda d: F.call_function("shiftrightunsigned", d, F.lit(16)) % SAMPLED == 0)
    differ = lambda a, b: F.size(F.array_except(a, b)) + F.size(F.array_except(b, a))
    expected = differ(sample(F.col("a")), sample(F.col("b"))) * SAMPLED
    # All that a row needs once is worked out before its digests are listed.
    sized = pairs.dropDuplicates(keys).select(*keys, (F.floor(expected / BLOCK_DIGESTS) + 1).cast("int").alias("blocks"),
                         F.concat(_signed(F.col("a"), 1), _signed(F.col("b"), -1)).alias("signed"))
    signed = sized.select(*keys, "blocks", F.inline_outer("signed"))
    block = F.pmod(F.xxhash64("digest"), F.col("blocks")).alias("block")
    # Digests are kept for further attempts. A wrong lowest bit, which the check can mend, stands for the sign -1.
    kept = F.collect_list(F.when(F.col("sign") == 1, F.col("digest")).otherwise(F.col("digest").bitwiseXOR(F.lit(1).cast("long"))))
    blocks = signed.groupBy(*keys, block).agg(kept.alias("kept"), *_first_sketch())
    digests = F.transform("kept", lambda d: F.struct(_checked(d).alias("digest"), F.when(_checked(d) == d, 1).otherwise(-1).alias("sign")))
    return _peel_first(blocks, [*keys, "kept"]).select(
        *keys, F.coalesce("found", _with(digests, recover)).alias("found")).groupBy(*keys).agg(
        F.flatten(F.collect_list("found")).alias("differing"))


def fingerprints(sets: DataFrame, keys: list[str]) -> DataFrame:
    """The sketch of each array ``digests`` written out (``fingerprint``: count and content of its cells), and its size ``n``.

    No two rows of ``sets`` have equal ``keys``.
    """
    sketches = sets.select(*keys, F.explode_outer("digests").alias("digest")).withColumn(
        "sign", F.when(F.col("digest").isNotNull(), 1)).groupBy(*keys).agg(*_first_sketch())
    cells = F.format_string(",".join(["%d:%x"] * len(_FIRST)), *[column for cell in _FIRST for column in cell])
    return sketches.select(*keys, "n", cells.alias("fingerprint"))


def next_ids(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``next_id``, the next smaller one; the smallest is followed by the largest."""
    ids = written(docs.select("doc_id").where("doc_id is not null").distinct()
                  .repartitionByRange(F.desc("doc_id")).withColumn("part", F.spark_partition_id()))
    heads = ids.groupBy("part").agg(F.max("doc_id").alias("head"))
    top = heads.agg(F.max("head")).first()[0]
    heads = heads.select("part", F.lead("head").over(Window.orderBy("part")).alias("next_head"))
    following = F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.desc("doc_id")))
    return ids.withColumn("next_id", following).join(heads, "part").select(
        "doc_id", F.coalesce("next_id", "next_head", F.lit(top)).alias("next_id"))


def _likeness(differ: Column, a: Column, b: Column) -> Column:
    """Share of all paragraphs that both have, from the set sizes and how many differ; 1 if both are empty."""
    either = (a + b + differ) / 2
    return F.when(either == 0, 1.0).otherwise(1 - differ / either)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a version whose last third comes from the next document.

    Documents follow each other by descending doc_id. Null texts count as
    empty. Rows that share a doc_id share the next document, of whose rows any
    one is taken. Rows without doc_id are left out, as they have no place.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sizes = texts.groupBy("doc_id").agg(F.floor(F.max(F.char_length("text")) / 3).cast("int").alias("most"))
    follows = written(next_ids(texts).join(sizes, "doc_id").select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("of"), "most"))
    third = (texts.join(follows, "doc_id").select(F.col("of").alias("doc_id"), F.left("text", F.col("most")).alias("start"),
                                                  paragraph_digests(F.col("text")).alias("next")).dropDuplicates(["doc_id"]))
    n = F.char_length("text")
    cut = F.floor(n / 3).cast("int")
    both = texts.join(third, "doc_id").select("doc_id", F.xxhash64("text").alias("version"), "text", "next", F.concat(
        F.left("text", n - cut), F.left("start", cut)).alias("edited_text"))
    own, edited = paragraph_digests(F.col("text")), paragraph_digests(F.col("edited_text"))
    row, keys = ["doc_id", "version"], ["doc_id", "version", "other"]
    sets = both.select(*row, own.alias("a"), F.array(
        F.struct(F.lit("edited").alias("other"), edited.alias("b")), F.struct(F.lit("next").alias("other"), F.col("next").alias("b"))).alias("others"))
    pairs = sets.select(*row, "a", F.inline_outer("others"))  # the outer form adds no filter that builds the sets again
    count = lambda other: F.max(F.when(F.col("other") == other, F.size("differing"))).alias(f"d_{other}")
    differ = differences(pairs, keys).groupBy(*row).agg(count("edited"), count("next"))
    texts_of = both.select(*row, F.array(F.struct(F.lit("own").alias("other"), own.alias("digests")),
                                         F.struct(F.lit("edited").alias("other"), edited.alias("digests"))).alias("sets"))
    of = lambda other, column: F.max(F.when(F.col("other") == other, F.col(column)))
    prints = fingerprints(texts_of.dropDuplicates(row).select(*row, F.inline_outer("sets")), keys).groupBy(*row).agg(
        of("own", "fingerprint").alias("fingerprint"), of("edited", "fingerprint").alias("edited_fingerprint"),
        of("own", "n").alias("n_own"), of("edited", "n").alias("n_edited"))
    described = both.select(*row, n.cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"), F.size("next").alias("n_next"))
    return described.join(differ, row).join(prints, row).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        _likeness(F.col("d_edited"), F.col("n_own"), F.col("n_edited")).alias("near_edited"),
        _likeness(F.col("d_next"), F.col("n_own"), F.col("n_next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited version, and how alike they are."""
    return fingerprint_documents(read_table(spark, tables_dir, "documents"))
