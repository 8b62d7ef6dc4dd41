"""Personal data in texts: email addresses, IP addresses, payment cards and phone numbers.

Nobody has labelled the spans.  Exact patterns give those that are certain.  Wider ones propose
more, such as a card right after a phone number, where the exact pattern takes both for one
number.  Four labelers vote on every span or abstain: its form, its check digit, words before
it that name such data (or other numbers), and the characters around it.  Expectation-
maximisation estimates from their agreement how far each can be trusted.  Its verdicts train the
classifier that decides on the wider spans.

All work on texts is done by built-in functions.  The model is fitted on the counts of equal
votes and features, of which there is a fixed number, whatever the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from impactlens.llm.tables import save

KINDS = ["email", "ip", "card", "phone"]

#: Spans that are certain.  Quantifiers don't give back, and a match can't start inside a run that
#: an earlier start has tried, so the time follows the length of the text.
EXACT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Spans that may be personal data: spelled-out addresses, IPv6, and numbers beside other numbers.
WIDE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+\x20?[(\[]at[)\]]\x20?[a-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[a-z0-9-]++)++",
    "ip": r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
    "card": r"(?<![0-9A-Za-z.-])(?:[0-9]{13,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}[\x20-][0-9]{6}[\x20-][0-9]{5})(?![0-9A-Za-z])",
    "phone": r"(?:\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{1,4}\)[\x20.-]?)?[0-9]{2,4}(?:[\x20.-][0-9]{2,4}){1,4}|(?<![0-9(])\([0-9]{3}\)\x20?[0-9]{3}-[0-9]{4}|(?<![0-9.-])[0-9]{3}-[0-9]{3}-[0-9]{4})(?!\.?[0-9])",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Words that announce personal data, and words that announce other numbers.
NAMED = {
    "email": "e-?mail|mail|contact|correo|courriel|write to|reach",
    "ip": "ip|address|host|server|client|login from",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta|payment",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono",
}
OTHER = "version|release|build|order|invoice|isbn|serial|part|token|hash|commit|ref|id|no|number|section|chapter"

YES, NO, ABSTAINS = 1, 0, 2
LABELERS = ["form", "check_digit", "named", "around"]
FEATURES = [*LABELERS, "digits", "left", "right"]
#: Votes that every labeler starts with, so that it counts as better than a guess.
TRUSTED, DOUBTED = 8.0, 2.0
#: How often a labeler is right about personal data and about other spans, where that is known:
#: one in ten numbers passes by chance.
KNOWN = {"check_digit": (0.999, 0.9)}
#: Spans that each value of a feature counts as having, in the proportion of the classes.
UNSEEN = 0.2
#: Characters looked at before a span.
CONTEXT = 24


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit fits the others (up to 19 of them)."""
    places = F.sequence(F.lit(1), F.length(digits))
    digit = lambda i: F.substring(digits, -i, F.lit(1)).cast("int")
    values = F.transform(places, lambda i: F.when(i % 2 == 1, digit(i)).otherwise(digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0)))
    return F.when(F.length(digits).between(12, 19), F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10 == 0).otherwise(False)


def matches(pattern: str) -> Column:
    """All matches in ``text``, each with the length of the gap before it and what is around it."""
    gaps, found = F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    around = F.transform(gaps, lambda g: F.struct(F.length(g).alias("gap"), F.right(g, F.lit(CONTEXT)).alias("before"), F.left(g, F.lit(1)).alias("after")))
    return F.when(
        F.rlike("text", F.lit(pattern)),
        F.transform(F.arrays_zip(around.alias("g"), F.slice(around, 2, F.greatest(F.size(around), F.lit(1))).alias("next"), found.alias("match")), lambda m: F.struct(m["g"]["gap"].alias("gap"), m["g"]["before"].alias("before"), m["next"]["after"].alias("after"), m["match"].alias("match"))),
    )


def all_matches(docs: DataFrame) -> DataFrame:
    """``row`` (a number of its own), ``doc_id`` and the matches of every pattern, for each row of ``docs``."""
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    columns = [matches(p).alias(f"{name}_{kind}") for name, patterns in (("exact", EXACT), ("wide", WIDE)) for kind, p in patterns.items()]
    return save(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", *columns), "matches")


def located(found: DataFrame) -> DataFrame:
    """One row for each match: row, kind, exact, start, end (in characters), match, before and after."""
    lists = [F.struct(F.lit(k).alias("kind"), F.lit(name == "exact").alias("exact"), F.col(f"{name}_{kind}").alias("list")) for name in ("exact", "wide") for k, kind in enumerate(KINDS)]
    each = found.select("row", F.explode(F.array(*lists)).alias("of")).filter("of.list is not null")
    each = each.select("row", "of.kind", "of.exact", F.posexplode("of.list").alias("i", "m")).filter("m.match is not null").select("row", "kind", "exact", "i", "m.*")
    so_far = W.partitionBy("row", "kind", "exact").orderBy("i").rowsBetween(W.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    return each.withColumn("end", end).withColumn("start", F.col("end") - F.length("match")).drop("i", "gap")


def certain() -> Column:
    """Whether an exact match passes the test of its kind."""
    digits = digits_of(F.col("match"))
    tests = [F.lit(True), F.rlike("match", F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$")), F.length(digits).between(16, 19) & passes_luhn(digits), F.length(digits).between(8, 15)]
    return F.element_at(F.array(*tests), F.col("kind") + 1)


def by_kind(*values: Column) -> Column:
    out = F.when(F.col("kind") == 0, values[0])
    for k, value in enumerate(values[1:], 1):
        out = out.when(F.col("kind") == k, value)
    return out


def described(spans: DataFrame) -> DataFrame:
    """Add the labelers' votes and the classifier's other features, all small whole numbers."""
    vote = lambda yes: F.when(yes, YES).otherwise(NO)
    digits = digits_of(F.col("match"))
    form = by_kind(
        F.rlike("match", F.lit(r"(?i)(?:\.|[(\[]dot[)\]])\x20?[a-z]{2,}$")),
        F.rlike("match", F.lit(r"^[1-9a-fA-F]")),
        F.rlike(digits, F.lit(r"^(?:4[0-9]{15}|5[1-5][0-9]{14}|2[2-7][0-9]{14}|3[47][0-9]{13}|6[0-9]{15})$")),
        F.rlike(digits, F.lit(r"^[1-9][0-9]{7,14}$")) & ~F.rlike("match", F.lit(r"[0-9]{12}")),
    )
    before = F.lower("before")
    ends = r")[^a-z0-9]{0,3}$"
    is_named = by_kind(*[F.rlike(before, F.lit(rf"(?:^|[^a-z])(?:{NAMED[k]}{ends}")) for k in KINDS])
    named = F.when(is_named, YES).when(F.rlike(before, F.lit(rf"(?:^|[^a-z])(?:{OTHER}{ends}")), NO).otherwise(ABSTAINS)
    inside = F.rlike(F.right("before", F.lit(1)), F.lit(r"[\p{L}0-9_=/\"#-]")) | F.rlike("after", F.lit(r"[\p{L}0-9_=/\"#-]"))
    char = lambda c: F.when(c == "", 0).when(F.rlike(c, F.lit(r"\s")), 1).when(F.rlike(c, F.lit(r"\p{L}")), 2).when(F.rlike(c, F.lit("[0-9]")), 3).otherwise(4)
    return spans.withColumns({
        "form": vote(form),
        "check_digit": F.when(F.col("kind") == KINDS.index("card"), vote(passes_luhn(digits))).otherwise(ABSTAINS),
        "named": named,
        "around": vote(~inside),
        "digits": F.least(F.length(digits), F.lit(24)),
        "left": char(F.right("before", F.lit(1))),
        "right": char(F.coalesce("after", F.lit(""))),
    })


def estimate_labels(counts: Sequence[Row], rounds: int = 25) -> list[float]:
    """Probability of each row of equal votes to be personal data, by expectation-maximisation.

    A labeler has its own reliability for each kind and each truth; abstaining says nothing.
    """
    votes = [[r[x] for x in LABELERS] for r in counts]
    truth = [sum(v == YES for v in some) / max(1, sum(v != ABSTAINS for v in some)) for some in votes]
    for _ in range(rounds):
        right, total, share = defaultdict(lambda: TRUSTED), defaultdict(lambda: TRUSTED + DOUBTED), defaultdict(lambda: [1.0, 2.0])
        for r, some, p in zip(counts, votes, truth):
            share[r["kind"]][0] += r["n"] * p
            share[r["kind"]][1] += r["n"]
            for labeler, v in enumerate(some):
                if v != ABSTAINS:
                    for answer, weight in ((YES, p), (NO, 1 - p)):
                        total[r["kind"], labeler, answer] += r["n"] * weight
                        right[r["kind"], labeler, answer] += r["n"] * weight * (v == answer)
        truth = []
        for r, some in zip(counts, votes):
            odds = math.log(share[r["kind"]][0] / (share[r["kind"]][1] - share[r["kind"]][0]))
            for labeler, v in enumerate(some):
                if v != ABSTAINS:
                    yes, no = KNOWN.get(LABELERS[labeler]) or (right[r["kind"], labeler, a] / total[r["kind"], labeler, a] for a in (YES, NO))
                    odds += math.log(yes / (1 - no)) if v == YES else math.log((1 - yes) / no)
            truth.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
    return truth


def train(counts: Sequence[Row], truth: Sequence[float]) -> dict[str, list[float]]:
    """A naive Bayes classifier: the log odds of each kind, and of each feature's values, 25 for a kind.

    A value that no span has had says nothing, and neither does one that all have: the spans that
    each class counts as having beforehand are shared out over the values.
    """
    classes = [[2.0, 2.0] for _ in KINDS]
    for r, p in zip(counts, truth):
        classes[r["kind"]][0] += r["n"] * p
        classes[r["kind"]][1] += r["n"] * (1 - p)
    seen = {f: [[UNSEEN * yes / (yes + no), UNSEEN * no / (yes + no)] for yes, no in classes for _ in range(25)] for f in FEATURES}
    for r, p in zip(counts, truth):
        beforehand = 2.0 / (sum(classes[r["kind"]]) - 4.0)
        for feature, values in seen.items():
            values[25 * r["kind"] + r[feature]][0] += r["n"] * (p + beforehand)
            values[25 * r["kind"] + r[feature]][1] += r["n"] * (1 - p + beforehand)
    odds = lambda pair: math.log(pair[0] / pair[1])
    model = {f: [odds(pair) - odds(classes[i // 25]) for i, pair in enumerate(values)] for f, values in seen.items()}
    return model | {"kind": [odds(pair) for pair in classes]}


def probability(model: dict[str, list[float]]) -> Column:
    odds = F.element_at(F.lit(model["kind"]), F.col("kind") + 1)
    for f in FEATURES:
        odds += F.element_at(F.lit(model[f]), F.col("kind") * 25 + F.col(f) + 1)
    return 1 / (1 + F.exp(-odds))


def personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, certain, score) of every row of ``docs``.

    ``start`` and ``end`` (exclusive) count characters.  Spans are in the order of ``KINDS``,
    then of their start.  Certain ones always stay and may overlap others of another kind.  The
    classifier adds those with a ``score`` of at least ``least`` among the wider ones that overlap
    neither a certain span nor another that starts earlier.

    Null and empty texts have no spans.  Repeated rows each have their own.  Other columns
    are ignored.  An empty table gives no rows.
    """
    found = all_matches(docs)
    spans = located(found).withColumn("certain", F.col("exact") & certain()).filter("certain or not exact")
    order = W.partitionBy("row").orderBy("start", F.desc("certain"), "kind", "end")
    before, after = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(1, W.unboundedFollowing)
    next_certain = F.min(F.when(F.col("certain"), F.col("start"))).over(after)
    free = (F.coalesce(F.max("end").over(before), F.lit(0)) <= F.col("start")) & (F.coalesce(next_certain, F.col("end")) >= F.col("end"))
    spans = described(spans.withColumn("free", free).filter("certain or free"))
    spans = save(spans.select("row", "kind", "start", "end", "certain", *FEATURES), "spans")
    counts = spans.groupBy("kind", *FEATURES).agg(F.count("*").alias("n")).orderBy("kind", *FEATURES).collect()
    model = train(counts, estimate_labels(counts))
    kept = spans.withColumn("score", probability(model)).filter(F.col("certain") | (F.col("score") >= least))
    names = F.element_at(F.lit(KINDS), F.col("kind") + 1)
    span = F.struct("kind", "start", "end", names.alias("name"), "certain", "score")
    lists = kept.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("list"))
    named = F.transform(F.coalesce("list", F.array()), lambda s: F.struct(s["name"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["certain"].alias("certain"), s["score"].alias("score")))
    return found.select("row", "doc_id").join(lists, "row", "left").select("doc_id", named.alias("spans"))
