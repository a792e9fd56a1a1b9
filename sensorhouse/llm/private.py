"""Personal data in text: fixed patterns, and more spans chosen by gradient-boosted trees.

Four patterns with their checks (address parts, Luhn digits, digit counts) give the base
spans. Wider generators propose overlapping candidates, among them the parts of long runs of
digits; boosted trees judge each by its format and context. They learn from candidates that
the checked patterns confirm and from ones that cannot be what they look like. Candidates
that only lack the sign a pattern asks for are not learned from, and the trees do not see
such signs, so these can be added. A threshold set on rows kept out of the fit selects what is added.

Everything runs as DataFrame expressions and Spark ML. Span positions come from splitting a
text by a pattern: the pieces between matches and the matches themselves add up to offsets.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorhouse.llm.rows import text_of
from sensorhouse.session import materialize

KINDS = ["email", "ip", "card", "phone"]
# Possessive repeats and look-behinds keep the time linear on very long runs; they match
# what the plain patterns match, leftmost and without overlap.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without the sign cannot match, which spares most texts the pattern.
NEEDS = {"email": "@", "phone": "+"}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Candidate generators: anything like an address with a spelled-out or plain sign, and any long run of digits.
WIDE = {
    "address": r"(?i)(?<![^\x20\x09-\x0D<(\[:,;])[a-z0-9._%+-]++(?:@|\x20?[\[(]at[\])]\x20?)[a-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[a-z0-9-]++)*+",
    "digits": r"\+?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
    "joined": r"(?<![0-9.])[0-9]++(?:\.[0-9]++){2,}+",
}


# Digits of a card number (with its check digit) and of a phone number.
CARD, PHONE = (12, 19), (9, 15)
# Characters that hold the gap between two groups of digits and one digit.
NEAR = 3
# Texts are cut into blocks of so many characters, to reach any place without reading up to it.
BLOCK = 512
# Matches whose places are added up at a time.
BATCH = 256
# Overlapping additions are weighed against each other within so many characters.
REACH = 1024
# Characters of a text whose candidates are compared with the base spans there.
STRETCH = 10_000
# A phone number with its sign or in usual groups, or a card number in its usual groups.
WHOLE = (
    r"^(?:\+.*|[0-9]{3}[\x20.-][0-9]{3}[\x20.-][0-9]{4}|0[0-9]{1,4}[\x20.-][0-9]{5,8}"
    r"|[0-9]{4}(?:[\x20-]?[0-9]{4}){3}|[0-9]{4}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5})$"
)
AT, DOT = r"(?i)\x20?[\[(]at[\])]\x20?", r"(?i)\x20?[\[(]dot[\])]\x20?"
# Dates and decimal numbers, which have as many digits as a phone number.
NO_PHONE = r"^(?:(?:19|20)[0-9]{2}[.-][0-9]{1,2}[.-][0-9]{1,2}(?![0-9])|[0-9]{1,2}[.-][0-9]{1,2}[.-](?:19|20)[0-9]{2}(?![0-9])|[0-9]+\.[0-9]+$)"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, not at each place that names it."""
    return F.transform(F.array(value), use)[0]


def _numerals(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _card(numerals: Column) -> Column:
    return F.length(numerals).between(*CARD) & F.call_function("luhn_check", numerals)


def _valid(kind: str, found: Column) -> Column:
    digits = _numerals(found)
    if kind == "ip":
        return found.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return _card(digits)
    return F.length(digits).between(*PHONE) if kind == "phone" else F.lit(True)


def _blocks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def _cut(blocks: Column, at: Column, length: Column) -> Column:
    """At most ``BLOCK`` characters of a text in blocks, from position ``at`` on."""
    i = F.floor(at / BLOCK).cast("int")
    both = F.concat(F.coalesce(F.get(blocks, i), F.lit("")), F.coalesce(F.get(blocks, i + 1), F.lit("")))
    return F.substring(both, at % BLOCK + 1, length)


def matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, found) of all matches, in code points, end exclusive.

    Places are running sums of the lengths of gaps and matches, taken within batches and then
    over batches: appending to an array copies it, which a single sum over all would do too often.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    none = F.expr("cast(array() as array<struct<start:int,end:int,found:string>>)")

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    def batches(pairs: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        firsts = F.sequence(F.lit(1), F.size(pairs), F.lit(BATCH))
        return F.transform(firsts, lambda first: F.aggregate(F.slice(pairs, first, F.lit(BATCH)), start, add))

    def joined(parts: Column) -> Column:
        ends = F.aggregate(parts, F.array(F.lit(0)), lambda ends, part: F.array_append(ends, F.element_at(ends, -1) + part["at"]))
        moved = lambda span, by: F.struct((span["start"] + by).alias("start"), (span["end"] + by).alias("end"), span["found"].alias("found"))
        placed = lambda part, by: F.transform(part["spans"], lambda span: moved(span, by))
        return _once(ends, lambda ends: F.flatten(F.zip_with(parts, F.slice(ends, F.lit(1), F.size(parts)), placed)))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, f: F.struct(g.alias("gap"), f.alias("found")))
    return F.when(F.size(found) == 0, none).otherwise(_once(pairs, lambda pairs: _once(batches(pairs), joined)))


def _only_with(sign: str | None, text: Column, spans: Column) -> Column:
    return F.when(text.contains(sign) if sign else text.rlike("[0-9]"), spans)


SPAN = "array<struct<start:int,kind:int,end:int>>"


def base_spans(text: Column) -> list[Column]:
    """One array of (start, kind, end) per kind, in the order of ``KINDS``."""
    none = F.expr(f"cast(array() as {SPAN})")

    def of(number: int, kind: str) -> Column:
        found = F.filter(_only_with(NEEDS.get(kind), text, matches(text, BASE[kind])), lambda s: _valid(kind, s["found"]))
        return F.coalesce(F.transform(found, lambda s: _span(s, F.lit(number))), none)

    return [of(number, kind) for number, kind in enumerate(KINDS)]


def _span(s: Column, kind: Column) -> Column:
    return F.struct(s["start"].alias("start"), kind.alias("kind"), s["end"].alias("end"))


def _parts(run: Column, blocks: Column) -> Column:
    """Parts of a run of digits that start and end at a separator and can be a card or phone number.

    Unless its form shows that it is whole, a part must stand at an end of the run or be set
    off by another separator than its own, on both sides. Only the text next to a part decides,
    so the numbers of a long table are judged like those of a short one.
    """
    numerals_of_run = F.length(_numerals(run["found"]))
    # As _numerals, but faster on short text with no other signs.
    only_numerals = lambda found: F.translate(found, "+ ().-", "")

    def fits(s: Column) -> Column:
        numerals = only_numerals(s["found"])
        before, after = F.least(s["start"] - run["start"], F.lit(NEAR)), F.least(run["end"] - s["end"], F.lit(NEAR))

        def apart(rest: Column, gap: str) -> Column:
            own = F.split(s["found"], "[0-9]+")
            return (only_numerals(rest) == "") | ~F.array_contains(own, F.regexp_extract(rest, gap, 0))

        set_off = apart(_cut(blocks, s["start"] - before, before), "[^0-9]+$") & apart(_cut(blocks, s["end"], after), "^[^0-9]+")
        size = F.length(numerals).between(*PHONE) | _card(numerals)
        return size & (s["found"] != run["found"]) & (set_off | s["found"].rlike(WHOLE))

    def of(groups: Column) -> Column:
        def from_group(first: Column, i: Column) -> Column:
            start = run["start"] + first["start"]
            # A number has at most 19 digits, and two characters before each at most.
            near = F.filter(F.slice(groups, i + 1, CARD[1]), lambda last: (last["end"] - first["start"]).between(PHONE[0], 3 * CARD[1]))

            def part(last: Column) -> Column:
                length = last["end"] - first["start"]
                return F.struct(start.alias("start"), (start + length).alias("end"), _cut(blocks, start, length).alias("found"))

            return F.filter(F.transform(near, part), fits)

        return F.flatten(F.transform(groups, from_group))

    none = F.expr("cast(array() as array<struct<start:int,end:int,found:string>>)")
    parts = _once(matches(run["found"], r"\+?[0-9]++"), of)
    return F.when((numerals_of_run > PHONE[0]) & run["found"].rlike("[0-9][^0-9]"), parts).otherwise(none)


def candidates(text: Column) -> Column:
    """Overlapping proposals of all generators with the text around them."""

    signs = {"address": r"(?i)@|[\[(]at[\])]", "digits": "[0-9]", "joined": r"[0-9]\.[0-9]"}
    empty = F.expr("cast(array() as array<struct<start:int,end:int,source:int,found:string,before:string,after:string>>)")

    def of(source: int, name: str, blocks: Column) -> Column:
        def around(s: Column) -> Column:
            before = F.greatest(s["start"] - 12, F.lit(0))
            return F.struct(
                s["start"].alias("start"), s["end"].alias("end"), F.lit(source).alias("source"), s["found"].alias("found"),
                _cut(blocks, before, s["start"] - before).alias("before"), _cut(blocks, s["end"], F.lit(12)).alias("after"),
            )

        found = matches(text, WIDE[name])
        if name == "digits":
            found = _once(found, lambda runs: F.concat(runs, F.flatten(F.transform(runs, lambda run: _parts(run, blocks)))))
        return F.coalesce(F.when(text.rlike(signs[name]), F.transform(found, around)), empty)

    return _once(_blocks(text), lambda blocks: F.concat(*[of(source, name, blocks) for source, name in enumerate(WIDE)]))


def _plain(source: Column, found: Column) -> Column:
    """The candidate with spelled-out signs written plainly, without a leading plus and, for cards, without gaps."""
    address = F.regexp_replace(F.regexp_replace(found, AT, "@"), DOT, ".")
    card = F.when(_kind(source, found) == 2, F.regexp_replace(found, r"(?<=[0-9])[\x20-](?=[0-9])", ""))
    return F.when(source == 0, address).otherwise(F.coalesce(card, F.regexp_replace(found, r"^\+", "")))


def _kind(source: Column, found: Column) -> Column:
    card = ~found.startswith("+") & _card(_numerals(found))
    return F.when(source == 0, 0).when(source == 2, 1).when(card, 2).otherwise(3)


def _alone() -> Column:
    return ~F.col("c.before").rlike("[A-Za-z0-9_]$") & ~F.col("c.after").rlike("^[A-Za-z0-9_]")


def _possible() -> Column:
    """Whether a candidate passes the checks of its kind, whatever sign it lacks; numbers must stand alone."""
    kind, plain = F.col("kind"), F.col("plain")
    phone = _valid("phone", plain) & (F.col("c.found").startswith("+") | ~plain.rlike(NO_PHONE))
    return F.when(kind == 0, plain.rlike("@[^.]+[.]")).when(kind == 1, _valid("ip", plain)).otherwise(_alone() & ((kind == 2) | phone))


def _impossible() -> Column:
    """Numbers that are part of a word, an address or an IP, or have no gaps and too few or too many digits."""
    in_other = F.exists("base", lambda b: (b["kind"] < 2) & (b["start"] <= F.col("c.start")) & (F.col("c.end") <= b["end"]))
    wrong_size = (F.col("kind") == 3) & F.col("plain").rlike("^[0-9]+$") & ~_valid("phone", F.col("plain"))
    return (F.col("kind") >= 2) & (in_other | ~_alone() | wrong_size)


def _features() -> dict[str, Column]:
    plain, before, after = F.col("plain"), F.col("c.before"), F.col("c.after")
    count = lambda of, chars: (F.length(of) - F.length(F.regexp_replace(of, chars, ""))).cast("double")
    flag = lambda condition: condition.cast("double")
    return {
        "of_kind": F.col("kind").cast("double"),
        "letters": count(plain, "[A-Za-z]"),
        "dots": count(plain, "[.]"),
        "gaps": flag(plain.rlike(r"[\x20()-]")),
        "longest_part": F.array_max(F.transform(F.split(plain, "[^A-Za-z0-9]+"), F.length)).cast("double"),
        "text_before": flag(before.rlike(r"[A-Za-z]$")),
        "text_after": flag(after.rlike(r"^[A-Za-z]")),
    }


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _beside_base(rows: DataFrame) -> DataFrame:
    """``row, base, c``: each candidate with the base spans around it.

    Texts are taken in stretches of ``STRETCH`` characters, so that a candidate in a long
    list of addresses is not compared with all of them.
    """
    starts = F.transform("proposed", lambda c: c["start"])
    here = F.filter("proposed", lambda c: F.floor(c["start"] / STRETCH) == F.col("stretch"))
    last = F.array(F.array_max(F.transform(here, lambda c: c["end"])))  # bound once, not per span
    base = F.transform(last, lambda end: F.filter("base", lambda b: (b["end"] > F.col("stretch") * STRETCH) & (b["start"] < end)))
    return (
        rows.select("row", "base", "proposed", F.explode(F.sequence(F.lit(0), F.floor(F.array_max(starts) / STRETCH).cast("int"))).alias("stretch"))
        .select("row", base[0].alias("base"), here.alias("here"))
        .select("row", "base", F.explode("here").alias("c"))
    )


def _chosen(rows: DataFrame, precision: float) -> DataFrame | None:
    """``row, start, kind, end, p`` of candidates the trees accept; None if there is nothing to learn."""
    proposed = _beside_base(rows).select(
        "*", _plain(F.col("c.source"), F.col("c.found")).alias("plain"), _kind(F.col("c.source"), F.col("c.found")).alias("kind")
    ).withColumn("possible", _possible())
    same = lambda b: (b["start"] == F.col("c.start")) & (b["end"] == F.col("c.end")) & (b["kind"] == F.col("kind"))
    # Near misses get no label: they are what the trees are to judge.
    label = F.when(F.exists("base", same), F.when(F.col("possible"), 1.0)).when(_impossible(), 0.0)
    features = _features()
    table = proposed.select(
        "row", "c", "kind", "possible", label.alias("label"), F.exists("base", lambda b: _overlap(b, F.col("c"))).alias("taken"),
        *[column.alias(name) for name, column in features.items()],
    )
    as_vector = VectorAssembler(inputCols=list(features), outputCol="features")
    # Many candidates look alike to the trees: each form is learned once, weighted by their number.
    apart = F.xxhash64("c.found", "c.before") % 5 == 0
    forms = table.filter("label is not null").groupBy(*features, "label", apart.alias("apart")).agg(F.count("*").cast("double").alias("weight"))
    learn = materialize(as_vector.transform(forms.orderBy(*features, "label", "apart")))
    fit = learn.filter("not apart")
    if fit.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=3, cacheNodeIds=False, weightCol="weight").fit(fit)
    p = vector_to_array("probability")[1]
    bins = (
        model.transform(learn.filter("apart")).groupBy(F.floor(p * 100).alias("bin"))
        .agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all")).orderBy(F.desc("bin")).collect()
    )  # at most 101 rows
    right = total = 0
    threshold = 1.01
    for r in bins:
        right, total = right + r.right, total + r["all"]
        if right >= precision * total:
            threshold = r.bin / 100
    accepted = model.transform(as_vector.transform(table.filter("possible and not taken"))).withColumn("p", p).filter(F.col("p") >= max(threshold, 0.5))
    return accepted.select("row", F.col("c.start").alias("start"), "kind", F.col("c.end").alias("end"), "p")


def _likeliest(more: str) -> Column:
    """Spans without overlap, taken in order of likelihood; of equally likely ones the first and longest."""
    order = F.array_sort(F.transform(more, lambda x: F.struct((-x["p"]).alias("p"), x["start"].alias("start"), (-x["end"]).alias("end"), x["kind"].alias("kind"))))
    spans = F.transform(order, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), (-x["end"]).alias("end"), (-x["p"]).alias("p")))
    add = lambda kept, x: F.when(F.exists(kept, lambda k: _overlap(k, x)), kept).otherwise(F.array_append(kept, x))
    return F.aggregate(spans, F.expr("cast(array() as array<struct<start:int,kind:int,end:int,p:double>>)"), add)


def _without_overlap(extra: DataFrame) -> DataFrame:
    """``row, more``: the additions of each text that stay, none overlapping another.

    Additions that hang together are weighed against each other. In a table of numbers they
    hang together throughout: there, each stretch of ``REACH`` characters is weighed by
    itself, and of two that overlap where stretches meet the likelier stays.
    """
    in_order = Window.partitionBy("row").orderBy("start", "end", "kind")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (F.col("start") >= reached), F.col("start"))
    taken = (
        extra.withColumn("opens", opens)
        .withColumn("cluster", F.max("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "cluster", F.floor((F.col("start") - F.col("cluster")) / REACH))
        .agg(F.collect_list(F.struct("start", "kind", "end", "p")).alias("more"))
        .select("row", F.inline(_likeliest("more")))
    )
    last, following = F.lag(F.struct("end", "p")).over(in_order), F.lead(F.struct("start", "p")).over(in_order)
    beaten = ((last["end"] > F.col("start")) & (last["p"] >= F.col("p"))) | ((following["start"] < F.col("end")) & (following["p"] > F.col("p")))
    return (
        taken.withColumn("beaten", F.coalesce(beaten, F.lit(False)))
        .filter("not beaten")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "kind", "end")).alias("more"))
    )


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", precision: float = 0.98) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base, spans`` per row of ``docs``.

    ``base`` and ``spans`` are arrays of (start, kind, end) in order of start and kind, the
    second with the spans the trees add; added spans never overlap base ones, and of
    overlapping additions the likeliest stays. The trees are fitted on all candidates
    with a label but a fifth, and must reach ``precision`` on that fifth. NULL and empty texts have no spans.
    """
    plain = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), text_of(f"`{text}`").alias("text"))
    found = plain.select(
        "doc_id", *[c.alias(k) for k, c in zip(KINDS, base_spans(F.col("text")))], candidates(F.col("text")).alias("proposed")
    )
    rows = materialize(
        found.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
            F.array_sort(F.concat(*KINDS)).alias("base"), "proposed",
        )
    )
    extra = _chosen(rows, precision)
    kept = rows.drop("proposed")
    if extra is None:
        return kept.drop("row").withColumn("spans", F.col("base"))
    return kept.join(_without_overlap(extra), "row", "left").select(
        "doc_id", *[f"n_{k}" for k in KINDS], "base",
        F.array_sort(F.concat("base", F.coalesce("more", F.expr(f"cast(array() as {SPAN})")))).alias("spans"),
    )


def shown(spans: str) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    name = lambda s: reduce(lambda rest, i: F.when(s["kind"] == i, KINDS[i]).otherwise(rest), range(3), F.lit(KINDS[3]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"].cast("string"), s["end"].cast("string"))), ",")
