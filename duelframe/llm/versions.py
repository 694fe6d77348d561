"""What changed between two versions of a text, from small sketches of their sentences.

A sketch is an invertible Bloom lookup table. Every sentence's digest is
added to one cell in each of three banks; a cell keeps a count, the digests'
exclusive or, and a check sum. Subtracting two sketches cancels all common
sentences; cells left with a single digest give it away, and taking it out
of its other cells frees the next ones. The counts left in a small sketch tell
how large one must be to give all digests away. All steps are SQL functions on
arrays, row by row, without a shuffle, and take time in proportion to the text
and the logarithm of the sketch's size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BANKS = 3
#: A bank of 2^b cells places a digest by b of its own bits; each bank has this many bits to itself.
BANK_BITS = 21
#: Binary logarithm of the cells per bank of the sketch that serves as fingerprint.
SMALL = 4
#: Rounds of peeling; each takes out all digests that stand alone.
ROUNDS = 24

#: Signs that end a sentence. The pattern's first class is a quick one for Latin letters; the second takes what it leaves.
ENDS = r".!?\n。！？।؟"
SENTENCE = rf"(?s)(?=.)[^.!?\n\u0300-\uffff]*+[^{ENDS}]*+[{ENDS}]*+[ \t\r\n]*+"
#: Longer sentences, in characters, are cut after signs and letters that come now and then in most scripts.
LONG = 400
MARKS = r",;|、，7jkqxJKQXжхЖХ倀-埿가-꿿"
PART = rf"(?s)(?=.)[^{MARKS}]{{0,{LONG}}}+[{MARKS}]?+"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once per row."""
    return F.transform(F.array(value), then)[0]


def sentence_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's sentences and lines, as many as it has.

    Very long ones, or a text without any end of a sentence, are cut at places
    that their own characters set, so there too an edit changes only what is near it.
    """
    long = lambda s: F.char_length(s) > LONG
    parts = lambda s: F.when(long(s), F.regexp_extract_all(s, F.lit(PART), F.lit(0))).otherwise(F.array(s))
    cut = _let(F.regexp_extract_all(text, F.lit(SENTENCE), F.lit(0)), lambda found: F.when(F.exists(found, long), F.flatten(F.transform(found, parts))).otherwise(found))
    return F.array_distinct(F.transform(cut, lambda s: F.xxhash64(s)))


def _dealt(digests: Column, bits: Column, bank: int) -> Column:
    """The digests in each cell of a bank: halved by one bit after the other."""
    masks = F.transform(F.sequence(F.lit(0), bits - 1), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i + bank * BANK_BITS))

    def halves(groups: Column, mask: Column) -> Column:
        side = lambda group, one: F.filter(group, lambda d: (d.bitwiseAND(mask) != 0) if one else (d.bitwiseAND(mask) == 0))
        return F.flatten(F.transform(groups, lambda g: F.array(side(g, False), side(g, True))))

    return F.aggregate(masks, F.array(digests), halves)


def sketch(digests: Column, bits: Column) -> Column:
    """Cells of a set of digests, bank after bank, 2^bits in each: count n, digests d and check sums c."""
    zero = F.lit(0).cast("long")
    cell = lambda group: F.struct(
        F.size(group).alias("n"),
        F.aggregate(group, zero, lambda s, d: s.bitwiseXOR(d)).alias("d"),
        F.aggregate(group, zero, lambda s, d: s.bitwiseXOR(F.xxhash64(d))).alias("c"),
    )
    return _let(digests, lambda found: F.transform(F.concat(*(_dealt(found, bits, bank) for bank in range(BANKS))), cell))


def subtract(a: Column, b: Column) -> Column:
    """The cells of the digests that only one of two sketches has; n is what ``a`` has more than ``b``."""
    return F.zip_with(a, b, lambda x, y: F.struct((x["n"] - y["n"]).alias("n"), x["d"].bitwiseXOR(y["d"]).alias("d"), x["c"].bitwiseXOR(y["c"]).alias("c")))


def peel(cells: Column, bits: Column) -> Column:
    """The digests left in subtracted cells; null if some cannot be told apart."""

    def alone(cells: Column) -> Column:
        return F.array_distinct(F.transform(F.filter(cells, lambda x: (x["c"] != 0) & (F.xxhash64(x["d"]) == x["c"])), lambda x: x["d"]))

    def state(cells: Column, found: Column) -> Column:
        return _let(cells, lambda left: F.struct(left.alias("cells"), found.alias("found"), alone(left).alias("next")))

    def step(s: Column, _: Column) -> Column:
        return F.when(F.size(s["next"]) == 0, s).otherwise(state(subtract(s["cells"], sketch(s["next"], bits)), F.concat(s["found"], s["next"])))

    done = lambda s: F.when(F.forall(s["cells"], lambda x: (x["d"] == 0) & (x["c"] == 0)), s["found"])
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), state(cells, F.expr("cast(array() as array<bigint>)")), step, done)


def expected_difference(cells: Column, more: Column) -> Column:
    """About how many digests are left in subtracted cells of the small sketch.

    Each of them moves one count of a bank by one, up or down, so the squares
    of the counts add up to their number, but for the ``more`` digests that
    one set has than the other, which spread evenly.
    """
    size = 2.0**SMALL
    squares = F.aggregate(cells, F.lit(0.0), lambda s, x: s + x["n"].cast("double") * x["n"]) / BANKS
    return F.greatest(F.abs(more).cast("double"), (squares - more.cast("double") * more / size) * size / (size - 1))


def changed_digests(a: Column, b: Column, small_a: Column, small_b: Column) -> Column:
    """Digests that only one of two sets has.

    The small sketches of both sets tell how large a difference to expect. Sketches of
    that size are peeled, then some four times as large. The sets themselves
    are compared only where these fail too.
    """
    small = F.lit(SMALL)

    def tried(bits: Column) -> Column:
        return peel(subtract(sketch(a, bits), sketch(b, bits)), bits)

    def sized(expected: Column) -> Column:
        bits = F.least(F.lit(BANK_BITS), F.greatest(F.lit(SMALL + 1), F.ceil(F.log2(F.greatest(F.lit(1.0), expected * 0.6))))).cast("int")
        return _let(bits, lambda n: F.coalesce(tried(n), _let(F.least(F.lit(BANK_BITS), n + 2), tried), F.concat(F.array_except(a, b), F.array_except(b, a))))

    def first(cells: Column) -> Column:
        return _let(expected_difference(cells, F.size(a) - F.size(b)), lambda n: F.coalesce(F.when(n <= 2 * 2**SMALL, peel(cells, small)), sized(n)))

    return _let(subtract(small_a, small_b), first)


def small_sketch(digests: Column) -> Column:
    """The sketch of a set of digests that serves as its text's fingerprint; its size is the same for all texts."""
    return sketch(digests, F.lit(SMALL))


def write_fingerprint(cells: Column) -> Column:
    """A small sketch as a string: count, digests and check sums of each cell in hexadecimal."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(".", F.hex(c["n"]), F.hex(c["d"]), F.hex(c["c"]))), " ")


def read_fingerprint(text: Column) -> Column:
    """The small sketch that :func:`write_fingerprint` made a string of."""
    number = lambda parts, i: F.conv(parts[i], 16, -10).cast("long")
    cell = lambda parts: F.struct(number(parts, 0).cast("int").alias("n"), number(parts, 1).alias("d"), number(parts, 2).alias("c"))
    return F.transform(F.split(text, " "), lambda c: _let(F.split(c, r"\."), cell))


def likeness(a: Column, b: Column) -> Column:
    """How alike two texts are by their small sketches alone: 1 for equal texts, about 0 if no sentence is common.

    It is the number of sentences both have as a share of those that either
    has. Up to some thirty differing sentences are peeled and counted; the
    number of more is estimated from the cells' counts, with an error of about
    a fifth. Two empty texts are alike.
    """
    of = lambda cells: F.aggregate(cells, F.lit(0), lambda s, x: s + x["n"]) / BANKS

    def result(s: Column) -> Column:
        total, left = s["a"] + s["b"], s["left"]
        guess = F.least(total, expected_difference(left, s["a"] - s["b"]))
        share = lambda n: F.when(total == 0, 1.0).otherwise((total - n) / (total + n))
        return _let(guess, lambda n: share(F.coalesce(F.when(n <= 3 * 2**SMALL, F.size(peel(left, F.lit(SMALL)))), n)))

    return _let(F.struct(of(a).alias("a"), of(b).alias("b"), subtract(a, b).alias("left")), result)


def compare_versions(texts: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """``texts`` with a column ``name``: the sentences that differ between columns ``a`` and ``b``.

    It is a struct of ``removed`` and ``added``, the digests that only ``a``
    and only ``b`` has, and ``likeness``, the sentences both have as a share
    of those that either has: 1 for equal texts, 0 if none is common. Its
    ``small_a`` and ``small_b`` are the small sketches of both texts.

    Null texts are empty ones, and two empty texts are alike. Rows are
    independent, and all columns stay; one called ``name`` is replaced.
    """
    digests = F.struct(*(sentence_digests(F.coalesce(text, F.lit(""))).alias(side) for text, side in ((a, "a"), (b, "b"))))

    def result(sets: Column) -> Column:
        def of(changes: Column) -> Column:
            total, n = F.size(sets["a"]) + F.size(sets["b"]), F.size(changes)
            return F.struct(
                F.array_intersect(sets["a"], changes).alias("removed"),
                F.array_intersect(sets["b"], changes).alias("added"),
                F.when(total == 0, 1.0).otherwise((total - n) / (total + n)).alias("likeness"),
                sets["small_a"].alias("small_a"),
                sets["small_b"].alias("small_b"),
            )

        return _let(changed_digests(sets["a"], sets["b"], sets["small_a"], sets["small_b"]), of)

    def sketched(sets: Column) -> Column:
        return _let(F.struct(sets["a"].alias("a"), sets["b"].alias("b"), small_sketch(sets["a"]).alias("small_a"), small_sketch(sets["b"]).alias("small_b")), result)

    return texts.withColumn(name, _let(digests, sketched))
