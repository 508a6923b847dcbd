"""Find personal data in documents, with SQL functions only.

Generators with high recall propose spans, which may overlap. Those of the four
well-defined kinds count if their form is valid: an address, a card number with
the right check digit, and so on. The looser kinds (phone numbers without a
country code, identity numbers, account numbers) count if boosted trees over
their format and context score them above the threshold of their kind. No table
says which of these are personal. So invented numbers, and lookalikes such as
order numbers, are planted in passages of the documents: the trees learn from
some of them and the others set the thresholds.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import spans, tables
from farelens.llm.boosting import BoostedTrees, fit_boosted_trees
from farelens.runtime import cut_lineage

BASE_KINDS = ("email", "ip", "card", "phone")

# Every pattern starts only where no longer match could, and repeats single characters rather than
# groups, so that even a text of a million digits takes linear time and no deep recursion.
_GENERATORS = {
    # The domain ends before a dot that no label follows.
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-]"
    r"[A-Za-z0-9.-]*?(?=\.\.|\.?(?![A-Za-z0-9.-]))",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # A whole run of digits; longer ones are no card numbers.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "local_phone": r"(?<![0-9+.-])(?<!\+[0-9]{1,3}[ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
    "identity": r"(?<![0-9.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
}
LEARNT_KINDS = tuple(k for k in _GENERATORS if k not in BASE_KINDS)

# What a text must have for a kind to occur, to skip most texts cheaply. Card numbers may have a space
# or hyphen between all digits.
_NEEDS = {"email": "@", "ip": r"\.", "card": "[0-9][ -]?[0-9]", "phone": r"\+"}
_CONTEXT = 24

# Words that announce a personal number, and words that announce a number of something else.
_CUES = "phone|call|tel|fax|mobile|cell|contact|reach|text|ssn|social|security|tax|citizen|iban|account|bank|pay|transfer"
_OTHER_CUES = "order|part|item|invoice|lot|batch|ref|reference|serial|ticket|model|case|tracking|sku|version|catalogue|file"

# What stands before planted numbers. The trees learn from one list of a pair, the other sets the thresholds.
_PLANTED = {
    "local_phone": (["", "call ", "phone: ", "my mobile is "], ["", "tel. ", "fax ", "you can reach me at "]),
    "identity": (["", "SSN ", "social security number "], ["", "ssn: ", "tax number "]),
    "account": (["", "IBAN ", "pay to account "], ["", "iban: ", "transfer to "]),
}
_PLANTED_LOOKALIKES = (
    ["order ", "part no. ", "invoice #", "lot ", "serial number ", "tracking: ", "file "],
    ["item ", "ref. ", "ticket #", "batch no. ", "case ", "sku: ", "model number "],
)
_BLANK_PASSAGES = 1000  # so that a few documents, too, give enough examples
_SCORES = 2**16  # steps in which scores are counted; a power of two divides without rounding
_CANDIDATE = "struct<kind:string,start:int,end:int,match:string,before:string,after:string>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(candidate: Column) -> Column:
    """Whether a candidate of a well-defined kind has a valid form."""
    kind, match = candidate["kind"], candidate["match"]
    small = F.forall(F.split(match, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", small)
        .when(kind == "card", F.call_function("luhn_check", _digits(match)))
        .when(kind == "phone", F.length(_digits(match)).between(10, 15))
        .otherwise(False)
    )


def _remainder_97(account: Column) -> Column:
    """Remainder by 97 of an account number with its first four characters last and letters as 10 to 35."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))

    def extended(rest: Column, c: Column) -> Column:
        return F.when(c >= "A", rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(extended(rest, c)))


def _well_formed(candidate: Column) -> Column:
    """Whether a candidate of a looser kind could have been issued."""
    kind, match = candidate["kind"], candidate["match"]
    return (
        F.when(kind == "local_phone", _digits(match).rlike("^[2-9][0-9]{2}[2-9]"))
        .when(kind == "identity", ~match.rlike("^(?:000|666|9)|-00-|-0000$"))
        .otherwise(_remainder_97(match) == 1)
    )


def _features(candidate: Column) -> Column:
    """Kind, format and context of a candidate of a looser kind as an array of numbers."""
    match, before, after = candidate["match"], F.lower(candidate["before"]), candidate["after"]
    announced = r"(?:^|[^a-z])(?:{})s?(?:[^a-z]+(?:no|nr|number|is|at|to|me|my|id))*[^a-z0-9]*$"
    return F.array(
        *(
            value.cast("double")
            for value in (
                *(candidate["kind"] == kind for kind in LEARNT_KINDS),
                _well_formed(candidate),
                F.length(match),
                F.length(F.regexp_replace(match, "[^A-Za-z]", "")),
                F.length(F.regexp_replace(match, "[^ ().-]", "")),
                before.rlike(announced.format(_CUES)),
                before.rlike(announced.format(_OTHER_CUES)),
                before.rlike("[a-z0-9#/_=]$"),
                after.rlike("^[A-Za-z0-9/_=]"),
            )
        )
    )


def running_sums(numbers: Column) -> Column:
    """The sums of the first one, two, three and so on of an array of integers.

    SQL extends an array by copying it. So the array is summed in blocks of the
    square root of its length, which are then put together: 100,000 numbers cost
    about as many copies as 5,000 would otherwise.
    """
    none = F.array().cast("array<int>")

    def extended(done: Column, n: Column) -> Column:
        total = done["total"] + n
        return F.struct(total.alias("total"), F.concat(done["sums"], F.array(total)).alias("sums"))

    def within(block: Column) -> Column:
        return F.aggregate(block, F.struct(F.lit(0).alias("total"), none.alias("sums")), extended)["sums"]

    def joined(done: Column, block: Column) -> Column:
        moved = F.transform(block, lambda s: s + done["total"])
        return F.struct(F.element_at(moved, -1).alias("total"), F.concat(done["blocks"], F.array(moved)).alias("blocks"))

    def summed(numbers: Column) -> Column:
        size = F.size(numbers)
        each = F.ceil(F.sqrt(size)).cast("int")
        starts = F.when(size > 0, F.sequence(F.lit(1), size, F.greatest(each, F.lit(1))))
        blocks = F.transform(starts, lambda start: within(F.slice(numbers, start, each)))
        begin = F.struct(F.lit(0).alias("total"), F.array().cast("array<array<int>>").alias("blocks"))
        return F.when(size > 0, F.flatten(F.aggregate(blocks, begin, joined)["blocks"])).otherwise(none)

    # As an argument of a lambda the numbers are computed once, not for every block.
    return F.transform(F.array(numbers), summed)[0]


def propose(docs: DataFrame, text_col: str = "text", kinds: tuple[str, ...] = tuple(_GENERATORS)) -> DataFrame:
    """``docs`` with the spans of the generators of ``kinds`` in ``candidates``, instead of the text.

    SQL returns matches without their positions. These follow from the lengths
    of the matches and of what lies between them.
    """
    text = F.col(text_col)
    others = [c for c in docs.columns if c != text_col]
    cut = docs
    generators = {kind: _GENERATORS[kind] for kind in kinds}
    for kind, pattern in generators.items():
        may = text.rlike(_NEEDS.get(kind, "[0-9]{2}"))
        cut = cut.withColumn(f"{kind}_matches", F.when(may, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))))
    for kind, pattern in generators.items():
        found = F.size(f"{kind}_matches") > 0
        cut = cut.withColumn(f"{kind}_gaps", F.when(found, F.split(text, pattern, -1)))

    def located(kind: str) -> Column:
        gaps = F.col(f"{kind}_gaps")
        parts = F.arrays_zip(
            F.col(f"{kind}_matches").alias("match"), gaps.alias("gap"), F.slice(gaps, 2, F.size(gaps)).alias("next")
        )

        matched = F.filter(parts, lambda part: part["match"].isNotNull())
        lengths = F.transform(matched, lambda part: F.char_length(part["gap"]) + F.char_length(part["match"]))
        placed = F.arrays_zip(matched.alias("part"), running_sums(lengths).alias("end"))

        def candidate(placed: Column) -> Column:
            part, end = placed["part"], placed["end"]
            return F.struct(
                F.lit(kind).alias("kind"),
                (end - F.char_length(part["match"])).alias("start"),
                end.alias("end"),
                part["match"].alias("match"),
                F.right(part["gap"], F.lit(_CONTEXT)).alias("before"),
                F.left(part["next"], F.lit(_CONTEXT)).alias("after"),
            )

        return F.coalesce(F.transform(placed, candidate), F.array().cast(f"array<{_CANDIDATE}>"))

    return cut.select(*others, F.concat(*map(located, generators)).alias("candidates"))


def _passage(text: Column) -> Column:
    """What stands before and after a place in a text that its hash chooses."""
    place = F.pmod(F.xxhash64(text), F.greatest(F.char_length(text), F.lit(1))).cast("int")
    start = F.greatest(place - _CONTEXT, F.lit(0))
    return F.struct(
        F.substr(text, start + 1, place - start).alias("before"), F.substr(text, place + 1, F.lit(_CONTEXT)).alias("after")
    )


def _invented_number(kind: str, issued: Column, seed: Column) -> Column:
    """A made-up number of a kind, as it could be ``issued`` or not."""

    def number(size: int, nth: int) -> Column:
        return F.pmod(F.xxhash64(seed, F.lit(nth)), F.lit(size))

    def digits(n: int, number: Column) -> Column:
        return F.lpad(number.cast("string"), n, "0")

    style = number(4, 0)
    if kind == "local_phone":
        gap = F.when(style == 0, ".").when(style == 1, " ").otherwise("-")
        area = digits(3, F.when(issued, 200 + number(800, 1)).otherwise(number(200, 1)))
        start = F.when(style == 3, F.concat(F.lit("("), area, F.lit(") "))).otherwise(F.concat(area, gap))
        return F.concat(start, digits(3, 200 + number(800, 2)), gap, digits(4, number(10_000, 3)))
    if kind == "identity":
        area = F.when(issued, 1 + number(665, 1)).otherwise(900 + number(100, 1))
        return F.concat_ws("-", digits(3, area), digits(2, 1 + number(99, 2)), digits(4, 1 + number(9999, 3)))
    country = F.when(style < 2, "DE").otherwise("BE")
    rest = F.concat(digits(12, number(10**12, 1)), F.when(style < 2, digits(6, number(10**6, 2))).otherwise(""))
    check = F.when(issued, 98).otherwise(99) - _remainder_97(F.concat(country, F.lit("00"), rest))
    plain = F.concat(country, digits(2, check), rest)
    return F.when(style % 2 == 0, plain).otherwise(F.regexp_replace(plain, "(.{4})(?!$)", "$1 "))


def planted_numbers(passages: DataFrame) -> DataFrame:
    """An invented number of each looser kind, and a lookalike of each, in every passage.

    Half of the lookalikes are announced as numbers of something else. The others
    are announced as personal, but cannot have been issued.

    Returns ``learns, kind, personal, draw, c``: whether the trees may learn from
    it, and the candidate that its generator proposes, null if it finds none.
    """
    seed = F.xxhash64("seed", "passage")
    learns = F.pmod(seed, F.lit(2)) == 0

    def planted(kind: str, personal: bool) -> Column:
        own = F.xxhash64(seed, F.lit(kind), F.lit(personal))
        issued = F.lit(personal) | (F.pmod(F.xxhash64(own), F.lit(2)) == 0)

        def one_of(phrases: list[str]) -> Column:
            return F.element_at(F.array(*map(F.lit, phrases)), (1 + F.pmod(own, F.lit(len(phrases)))).cast("int"))

        def phrase(part: int) -> Column:
            own_kind = one_of(_PLANTED[kind][part])
            return own_kind if personal else F.when(issued, one_of(_PLANTED_LOOKALIKES[part])).otherwise(own_kind)

        return F.struct(
            F.lit(kind).alias("kind"),
            F.lit(personal).alias("personal"),
            own.alias("draw"),
            F.when(learns, phrase(0)).otherwise(phrase(1)).alias("phrase"),
            _invented_number(kind, issued, own).alias("number"),
        )

    every = F.array(*(planted(kind, personal) for kind in LEARNT_KINDS for personal in (True, False)))
    rows = passages.select("passage", learns.alias("learns"), F.explode(every).alias("p")).select("passage", "learns", "p.*")
    text = F.concat("passage.before", F.lit(" "), "phrase", "number", F.lit(" "), "passage.after")
    proposed = propose(rows.withColumn("text", text).drop("passage", "phrase"), kinds=LEARNT_KINDS)
    own = F.filter("candidates", lambda c: (c["kind"] == F.col("kind")) & (c["match"] == F.col("number")))
    return proposed.select("learns", "kind", "personal", "draw", F.get(own, F.lit(0)).alias("c"))


def _score(model: BoostedTrees, candidate: Column) -> Column:
    """The model's score of a candidate; as an argument of a lambda its features are computed once."""
    return F.transform(F.array(_features(candidate)), model.probability_column)[0]


class Selection(NamedTuple):
    """From which score on candidates of a kind count, and how well that works on planted numbers."""

    threshold: float
    precision: float
    recall: float


def fit_selector(
    passages: DataFrame, most_each: int = 1_000, precision: float = 0.98
) -> tuple[BoostedTrees, dict[str, Selection]]:
    """Trees that tell personal numbers from lookalikes, and each looser kind's threshold.

    ``passages`` has a column ``passage`` with the text before and after a place,
    and ``seed``, which tells equal ones apart. Numbers are planted in all of them.
    The trees learn from one half; where that has more than ``most_each`` numbers
    of a kind, personal or not, from about so many, drawn by hash. The whole other
    half, with phrases that the trees have not seen, sets the thresholds: the
    lowest score from which on the selected numbers of a kind reach ``precision``.
    If there is none, nothing of that kind is selected.
    """
    planted = planted_numbers(passages)
    size = passages.count() / 2
    place = F.pmod("draw", F.lit(2**32)) / 2**32
    drawn = planted.where(F.col("learns") & (place * size < most_each))
    features = F.when(F.col("c").isNotNull(), _features(F.col("c"))).alias("x")
    # Nulls are left out here: a filter on them would find the candidates a second time.
    rows = sorted({(*row[:2], tuple(row["x"])) for row in drawn.select("draw", "personal", features).collect() if row["x"]})
    x = np.array([x for *_, x in rows], float).reshape(len(rows), -1)
    model = fit_boosted_trees(x, np.array([personal for _, personal, _ in rows], float), trees=8, depth=3, rate=0.5)

    score = F.when(F.col("c").isNull(), -1).otherwise(F.floor(_score(model, F.col("c")) * _SCORES))
    counts = planted.where("NOT learns").groupBy("kind", score.alias("score"))
    by_score = counts.agg(F.count_if("personal").alias("right"), F.count("*").alias("all")).orderBy(F.desc("score")).collect()
    return model, {kind: _selection([row for row in by_score if row["kind"] == kind], precision) for kind in LEARNT_KINDS}


def _selection(by_score: list, precision: float) -> Selection:
    """The selection for counts of right and all candidates by falling score; -1 stands for those not proposed."""
    personal = sum(row["right"] for row in by_score)
    best, right, total = Selection(2.0, 1.0, 0.0), 0, 0
    for row, below in zip(by_score, [*(row["score"] for row in by_score[1:]), 0]):
        right, total = right + row["right"], total + row["all"]
        if row["score"] >= 0 and right >= precision * total:
            # Halfway to the next score, so that candidates a little unlike the planted ones count.
            best = Selection((row["score"] + max(below, 0)) / 2 / _SCORES, right / total, right / max(personal, 1))
    return best


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the spans of personal data, ``found``, of every row of ``docs``.

    They are in order of their start, then of the kinds. A null or empty text has
    none; repeated rows are repeated and other columns are left behind.
    """
    rows = tables.id_and_text(docs, id_col, text_col).withColumn("passage", _passage(F.col("text")))
    proposed = cut_lineage(propose(rows))
    blank = docs.sparkSession.range(_BLANK_PASSAGES).select(
        F.col("id").alias("seed"), F.struct(F.lit("").alias("before"), F.lit("").alias("after")).alias("passage")
    )
    model, selections = fit_selector(proposed.select(F.xxhash64("doc_id").alias("seed"), "passage").union(blank))

    def selected(c: Column) -> Column:
        threshold = F.lit(2.0)
        for kind, selection in selections.items():
            threshold = F.when(c["kind"] == kind, selection.threshold).otherwise(threshold)
        return F.when(c["kind"].isin(*BASE_KINDS), _valid(c)).otherwise(_score(model, c) >= threshold)

    position = F.array(*map(F.lit, _GENERATORS))
    chosen = F.filter("candidates", selected)
    keyed = F.transform(
        chosen,
        lambda c: F.struct(c["start"].alias("start"), F.array_position(position, c["kind"]).alias("n"), c["end"].alias("end")),
    )
    found = F.transform(
        F.sort_array(keyed),
        lambda s: F.struct(F.element_at(position, s["n"].cast("int")).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return proposed.select("doc_id", found.alias("found"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each kind in every document, and where it stands.

    ``base_sha256`` is the digest of the well-defined kinds' spans, which shows
    cheaply whether two scans agree; ``spans`` has the selected ones, too.
    """
    found = F.col("found")
    return find_personal_data(tables.documents(spark, data_dir)).select(
        "doc_id",
        *(spans.count_kind(found, kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(spans.as_text(spans.of_kinds(found, BASE_KINDS)), 256).alias("base_sha256"),
        spans.as_text(found).alias("spans"),
    )
