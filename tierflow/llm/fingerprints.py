"""Document fingerprints by consistent weighted sampling, in DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.text import read_documents

GROUPS, SAMPLES = 8, 8
_PER_ROW = 2  # samples drawn side by side in one row
_UNIT = float(1 << 20)


def split_words(text: Column) -> Column:
    """The words between white space; one empty word for a text without any."""
    return F.split(F.btrim(text, F.lit(" \t\n\r\f\v")), r"\s+")


def runs_of(words: Column, length: int) -> Column:
    """Every run of ``length`` words, as structs w0, w1, ...; a shorter text is one run."""
    size = F.greatest(F.lit(1), F.size(words))
    shifted = [F.slice(words, i + 1, size).alias(f"w{i}") for i in range(1, length)]
    runs = F.slice(F.arrays_zip(words.alias("w0"), *shifted), 1, F.greatest(F.lit(1), size - length + 1))
    return F.when(words[0] != "", runs)


def _uniform(bits: Column, shift: int) -> Column:
    """A number in (0, 1] from 20 bits of a hash."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << 20) - 1)) + 1) / F.lit(_UNIT)


def _draws(term: Column, seed: Column, place: int) -> list[Column]:
    """What a term and a seed fix: r and ln c of two Gamma(2, 1) samples, a uniform b and a name."""
    first, second = F.xxhash64(term, seed), F.xxhash64(seed, term)
    return [
        (-F.log(_uniform(first, 0) * _uniform(first, 20))).alias(f"r{place}"),
        F.log(-F.log(_uniform(second, 0) * _uniform(second, 20) * F.lit(1 - 1e-12))).alias(f"log_c{place}"),
        _uniform(second, 40).alias(f"b{place}"),
        F.shiftrightunsigned(first, 40).alias(f"name{place}"),
    ]


def _sample(place: int, log_weight: Column) -> Column:
    """A sortable number for a term of some weight, least for the term that is sampled.

    The weight is rounded down to a level t on a random grid of step r in log space. The term with
    the least ``ln c - r * (t - b + 1)`` wins; the low 16 bits identify it together with t.
    """
    r, log_c, b, name = (F.col(f"{c}{place}") for c in ("r", "log_c", "b", "name"))
    t = F.floor(log_weight / r + b)
    order = ((log_c - r * (t - b + 1) + 100) * F.lit(float(1 << 38))).cast("long")
    return F.shiftleft(order, 16).bitwiseOR(name.bitwiseXOR(t * 40503).bitwiseAND(F.lit(65535)))


def signatures(texts: DataFrame, keys: list[str], columns: list[str], words: int = 2, groups: int = GROUPS, samples: int = SAMPLES) -> DataFrame:
    """Signatures of several text columns: for each row, samples of its counts of word runs.

    The terms are split into ``groups`` by their hash, and ``samples`` terms are drawn from each
    group. A signature is an array of numbers, one for each draw: its place, then 16 bits that
    identify the term and its weight. Two signatures agree in a share of places that estimates the
    generalised Jaccard similarity (sum of minima over sum of maxima) of the texts' counts; see
    :func:`likeness`. Drawing within groups makes that share steadier and costs less than drawing
    as often from all terms. A group without a term has no number.

    Rows are told apart by ``keys``. If ``texts`` is already partitioned by some of them, nothing
    is shuffled. A text without words has an empty signature or none; a row with no word in any
    of its texts is missing from the result.
    """
    named = F.explode(F.array(*[F.struct(F.lit(i).alias("which"), F.col(c).alias("text")) for i, c in enumerate(columns)]))
    split = texts.select(*keys, named.alias("t")).select(*keys, "t.which", split_words(F.col("t.text")).alias("words"))
    runs = split.select(*keys, "which", F.explode(runs_of(F.col("words"), words)).alias("run"))
    hashed = runs.select(*keys, "which", F.xxhash64(*[F.col(f"run.w{i}") for i in range(words)]).alias("term"))
    weights = hashed.groupBy(*keys, "term").agg(*[F.count(F.when(F.col("which") == i, 1)).alias(f"n{i}") for i in range(len(columns))])
    logs = {f"n{i}": F.when(F.col(f"n{i}") > 0, F.log(F.col(f"n{i}"))).alias(f"n{i}") for i in range(len(columns))}
    group = F.pmod("term", F.lit(groups)).cast("int").alias("group")
    parts = F.explode(F.sequence(F.lit(0), F.lit(samples // _PER_ROW - 1))).alias("part")
    spread = weights.select(*keys, "term", group, *logs.values(), parts)
    draws = [c for j in range(_PER_ROW) for c in _draws(F.col("term"), F.col("part") * _PER_ROW + j, j)]
    spread = spread.select(*keys, "group", "part", *logs, *draws)
    least = [F.min(_sample(j, F.col(n))).alias(f"{n}_{j}") for j in range(_PER_ROW) for n in logs]
    drawn = spread.groupBy(*keys, "group", "part").agg(*least)

    def numbers(i: int) -> Column:
        first = F.col("group") * samples + F.col("part") * _PER_ROW
        each = [F.shiftleft((first + j).cast("long"), 16).bitwiseOR(F.col(f"n{i}_{j}").bitwiseAND(F.lit(65535))) for j in range(_PER_ROW)]
        return F.when(F.col(f"n{i}_0").isNotNull(), F.array(*each))

    packed = drawn.select(*keys, *[numbers(i).alias(c) for i, c in enumerate(columns)])
    return packed.groupBy(*keys).agg(*[F.sort_array(F.flatten(F.collect_list(c))).alias(c) for c in columns])


def likeness(a: Column, b: Column) -> Column:
    """The share of equal numbers among the places filled in either signature, from 0 to 1.

    Two texts without words are alike; one is unlike any text with words.
    """
    none = F.array().cast("array<long>")
    a, b = F.coalesce(a, none), F.coalesce(b, none)
    places = F.size(F.array_union(*[F.transform(s, lambda x: F.shiftright(x, 16)) for s in (a, b)]))
    return F.when(places == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / places)


def as_text(signature: Column) -> Column:
    """A signature as hexadecimal text, six digits a number; empty for a text without words."""
    digits = F.array_join(F.transform(signature, lambda x: F.lpad(F.lower(F.hex(x)), 6, "0")), "")
    return F.coalesce(digits, F.lit(""))


def with_next_text(docs: DataFrame, rows_per_block: int = 1000, most_blocks: int = 10_000) -> DataFrame:
    """Every document beside the text of the next one by doc_id; the last is followed by the first.

    Returns block, place, extra, doc_id, text and next_text, partitioned by block. Blocks are
    ranges of doc_id with about equally many rows. The first row of a block is repeated
    (``extra``) at the end of the one before, so that a block never needs another's rows. Rows
    with a null doc_id come first, repeated ids are ordered by text, a null text counts as empty.
    """
    known = docs.agg(F.count("*").alias("rows"), F.min("doc_id").alias("first"), (F.count("*") > F.count("doc_id")).alias("nulls")).first()
    blocks = min(most_blocks, max(1, known["rows"] // rows_per_block))
    ranks = [i / blocks for i in range(1, blocks)]
    found = docs.agg(F.percentile_approx("doc_id", ranks, 20 * blocks)).first()[0] if ranks else []
    bounds = sorted({b for b in found or [] if b > known["first"]})
    # Looked up in two steps: the group of bounds, then the bound in the group.
    width = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[i : i + width] for i in range(0, len(bounds), width)] or [[]]
    heads = F.array(*[F.lit(g[0]) for g in groups[1:] if g]).cast("array<long>")
    group = F.size(F.filter(heads, lambda b: b <= F.col("doc_id")))
    inside = F.element_at(F.array(*[F.array(*map(F.lit, g)).cast("array<long>") for g in groups]), group + 1)
    block = F.coalesce(group * width + F.size(F.filter(inside, lambda b: b <= F.col("doc_id"))), F.lit(0))
    first = F.col("doc_id").isNull() if known["nulls"] else F.col("doc_id") == F.lit(known["first"])
    starts_block = F.array_contains(inside, F.col("doc_id"))
    before = F.when(first, F.lit(len(bounds))).when(starts_block, block - 1)
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.explode(F.array(F.struct(block.alias("block"), F.lit(False).alias("extra")), F.struct(before.alias("block"), F.lit(True).alias("extra")))).alias("at"))
    placed = placed.select("at.*", "doc_id", "text").where("block is not null")
    order = Window.partitionBy("block").orderBy("extra", "doc_id", "text")
    return placed.select("*", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("next_text"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edit replaces the last quarter of a text with the beginning of the next document.
    """
    docs = with_next_text(read_documents(spark, tables_dir))
    size = F.char_length("text")
    part = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - part), F.substring("next_text", F.lit(1), part))
    texts = docs.select("block", "place", "extra", "doc_id", "text", F.when(~F.col("extra"), edited).alias("edited"))
    signed = signatures(texts, ["block", "place"], ["text", "edited"]).withColumnsRenamed({"text": "fingerprint", "edited": "edited_fingerprint"})
    facts = texts.select("block", "place", "extra", "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    following = F.lead("fingerprint").over(Window.partitionBy("block").orderBy("place"))
    both = facts.join(signed, ["block", "place"], "left").withColumn("following", following).where("not extra")
    return both.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("following")).alias("near_next"),
    )
