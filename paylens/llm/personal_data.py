"""Finding personal data by labelers that vote, whose reliability is learnt
from how they agree, and a span classifier trained on their joint verdict."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.tables import keep

KINDS = ["email", "ip", "card", "phone"]

# Possessive quantifiers keep the matches of the plain patterns but never go back over a text; \G and
# the look-behind start a run of characters at its first one or where the match before ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?<=[0-9][0-9]|[0-9](?=[ -][0-9]))(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# What may be personal data beyond the exact forms: runs of digits in groups, spelt-out addresses,
# account numbers and long keys.
_CANDIDATE = (
    r"(?<![A-Za-z0-9])(?:[A-Za-z0-9][A-Za-z0-9._%+-]*+ ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63} ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z]{2,24}"
    r"|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}|[0-9a-fA-F]{32,64}"
    r"|\(?[0-9]{2,4}\)?[ .-][0-9]{2,4}[ .-][0-9]{2,6})(?![A-Za-z0-9])")
CONTEXT = 24
# Words that stand before personal data, and words that stand before numbers of other sorts.
GAZETTEER = "phone tel telefon mobile fax call contact mail email ssn iban account konto token password passwort secret key"
OTHERWISE = "version page isbn figure table section chapter seite edition vol"
LABELERS = ["shape", "gazetteer", "context", "grouping"]
EM_ROUNDS = 30
MIN_PROBABILITY = 0.9


def match_spans(text: str, pattern: str, holds=lambda match: F.lit(True)) -> Column:
    """The matches from left to right for which `holds`, as structs of start, end
    and match; starts follow from the lengths of the text between matches."""
    between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")
    return F.aggregate(
        F.arrays_zip(between.alias("gap"), matches.alias("match")),
        F.struct(F.lit(0).alias("at"), empty.alias("found")),
        lambda state, x: F.struct(
            (state["at"] + x["gap"] + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
            F.when(~F.coalesce(holds(x["match"]), F.lit(False)) | x["match"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(F.struct(
                (state["at"] + x["gap"]).alias("start"),
                (state["at"] + x["gap"] + F.length(x["match"])).alias("end"),
                x["match"].alias("match"))))).alias("found")),
        lambda state: state["found"])


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d: d.try_cast("int"))
    worth = F.transform(each, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _holds(kind: str, match: Column) -> Column:
    """The further condition on a match of the kind's pattern."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")).between(0, 3) & (
            F.coalesce(F.right(F.concat(F.lit("000"), p), F.lit(3)).try_cast("int"), F.lit(999)) <= 255))
    if kind == "card":
        return F.length(digits).between(14, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _named(kind: str):
    rank = KINDS.index(kind)
    return lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))


def exact_spans(text: str = "text") -> Column:
    """Emails, network addresses, card numbers and phone numbers of a text, as
    structs of start, kind's place in KINDS, end and kind, in that order."""
    # a text without the character that a kind cannot do without is not searched
    needs = {"email": F.col(text).contains("@"), "phone": F.col(text).contains("+"),
             "ip": F.col("_digits"), "card": F.col("_digits")}
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    found = []
    for kind in KINDS:
        spans = F.transform(match_spans(text, PATTERNS[kind], partial(_holds, kind)), _named(kind))
        found.append(F.when(needs[kind], spans).otherwise(none))
    return F.sort_array(F.concat(*found))


def _votes(candidates: DataFrame) -> DataFrame:
    """Each labeler's vote on a candidate: 1 personal, 0 not, -1 no opinion."""
    words = lambda listed: rf"(?i)(?<![a-z])(?:{'|'.join(listed.split())})(?![a-z])"
    digits = F.length(F.regexp_replace("match", "[^0-9]", ""))
    return (
        candidates.withColumn("shape", F.when(F.col("match").rlike(r"(?i)[(\[]at[)\]]|^[a-z]{2}[0-9]{2}"), 1)
                              .when(F.length("match") >= 32, 1).when(digits.between(9, 12), 1).otherwise(0))
        .withColumn("gazetteer", F.when(F.col("before").rlike(words(GAZETTEER)), 1)
                    .when(F.col("before").rlike(words(OTHERWISE)), 0).otherwise(-1))
        .withColumn("context", F.when(F.col("before").rlike(r"[:=#]\s*[\"']?$"), 1).otherwise(-1))
        .withColumn("grouping", F.when(F.col("match").rlike(r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$"), 1)
                    .when(F.col("match").rlike(r"^[0-9 .-]+$"), 0).otherwise(-1)))


def estimate_reliability(patterns: list, rounds: int = EM_ROUNDS) -> dict[tuple, float]:
    """Expectation-maximisation over counted vote patterns: the probability that
    a candidate with each pattern is personal data.

    The labelers err independently given the truth; a prior of two right votes
    to one wrong one keeps a labeler without rivals from being turned round."""
    votes = [tuple(p[name] for name in LABELERS) for p in patterns]
    counts = [p["count"] for p in patterns]
    chance = [sum(v == 1 for v in vote) / max(1, sum(v >= 0 for v in vote)) for vote in votes]
    for _ in range(rounds):
        total = sum(counts)
        share = (sum(n * q for n, q in zip(counts, chance)) + 1) / (total + 2) if total else 0.5
        right = []
        for k in range(len(LABELERS)):
            rate = []
            for truth in (1, 0):
                weights = [n * (q if truth else 1 - q) for n, q in zip(counts, chance)]
                said = sum(w for w, v in zip(weights, votes) if v[k] == truth)
                rate.append((said + 20) / (sum(w for w, v in zip(weights, votes) if v[k] >= 0) + 30))
            right.append(rate)
        chance = []
        for vote in votes:
            odds = math.log(share / (1 - share))
            for k, v in enumerate(vote):
                if v >= 0:
                    yes, no = right[k]
                    odds += math.log(yes / (1 - no)) if v else math.log((1 - yes) / no)
            chance.append(1 / (1 + math.exp(-odds)))
    return dict(zip(votes, chance))


def _candidates(text: str) -> Column:
    """Loose matches with the text before each, for texts that hold any."""
    spans = F.transform(match_spans(text, _CANDIDATE), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match"), F.substring(
            F.col(text), F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))
        ).alias("before")))
    return F.when(F.col("_digits") | F.col(text).contains("at)") | F.col(text).contains("at]"), spans)


def classified_spans(found: DataFrame) -> DataFrame:
    """row, more: further spans per row that the trained classifier takes for
    personal data; found has row, exact and candidates.

    Candidates inside exact spans are left out. The votes on the others are
    counted by pattern, 3^4 at most, which is all that leaves the cluster. The
    classifier is naive Bayes over a candidate's shape, its length and the word
    before it, with the labelers' joint verdict as its soft labels."""
    open_spans = (
        found.select("row", "exact", F.explode("candidates").alias("span"))
        .where(~F.exists("exact", lambda e: (e["start"] < F.col("span.end")) & (F.col("span.start") < e["end"])))
        .select("row", "span.*"))
    voted = keep(_votes(open_spans), "votes")
    chance = estimate_reliability(voted.groupBy(*LABELERS).count().collect())
    verdicts = F.create_map(*(F.lit(x) for vote, q in chance.items() for x in (",".join(map(str, vote)), q)))
    shape = F.regexp_replace(F.regexp_replace("match", "[A-Za-z]+", "a"), "[0-9]+", "9")
    cues = F.array(
        F.concat(F.lit("shape "), shape), F.concat(F.lit("size "), F.length("match").cast("string")),
        F.concat(F.lit("word "), F.lower(F.regexp_extract("before", r"([A-Za-z]+)[^A-Za-z]*$", 1))))
    verdict = verdicts[F.concat_ws(",", *(F.col(x).cast("string") for x in LABELERS))] if chance else F.lit(0.0)
    cue = keep(voted.select(
        F.struct("row", "start", "end").alias("candidate"), verdict.alias("verdict"), F.explode(cues).alias("cue")), "cues")
    total = cue.agg((F.sum("verdict") / 3).alias("yes"), (F.sum(1 - F.col("verdict")) / 3).alias("no")).first()
    yes, no = (total["yes"] or 0.0) + 1, (total["no"] or 0.0) + 1
    weights = cue.groupBy("cue").agg(F.log(
        (F.sum("verdict") + 0.5) / yes / ((F.sum(1 - F.col("verdict")) + 0.5) / no)).alias("weight"))
    return (
        cue.join(keep(weights, "weights"), "cue").groupBy("candidate")
        .agg((F.sum("weight") + math.log(yes / no)).alias("odds"))
        .where(F.col("odds") >= math.log(MIN_PROBABILITY / (1 - MIN_PROBABILITY)))
        .groupBy("candidate.row").agg(F.collect_set(F.struct(
            F.col("candidate.start").alias("start"), F.lit(len(KINDS)).alias("rank"),
            F.col("candidate.end").alias("end"), F.lit("other").alias("kind"))).alias("more")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, exact and spans, both arrays of structs of
    start, rank, end (exclusive, in code points) and kind.

    exact holds emails, network addresses, card and phone numbers of fixed form;
    spans has these and what the classifier adds, of kind other. A missing or
    empty text has none. Repeated rows get equal spans."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "_digits", F.col("text").rlike("[0-9]"))
    found = keep(rows.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row"), exact_spans().alias("exact"),
        _candidates("text").alias("candidates")), "personal")
    more = classified_spans(found.dropDuplicates(["row"]))
    return found.drop("candidates").join(more, "row", "left").select(
        "doc_id", "exact", F.when(F.col("more").isNull(), F.col("exact")).otherwise(
            F.sort_array(F.concat("exact", "more"))).alias("spans"))
