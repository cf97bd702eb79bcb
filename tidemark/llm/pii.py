"""Personal data and secrets in whole texts, found with DataFrame expressions alone.

Patterns with checks find emails, IP addresses, card numbers and phone numbers.  Other forms
are less certain: secrets, phone numbers without a country sign, and addresses written out with
"at" and "dot".  Generators with high recall propose spans of these, which may overlap each other
and the certain ones.  Gradient-boosted trees over the format and surroundings of a proposal
decide, beyond a threshold per form that is calibrated on held-out proposals.  The trees become a
column expression, so a text is searched in one pass over its own row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret", "local_phone", "written_email")
# A match may begin at the start of a run of its characters or where the last one ended;
# trying every place inside a run would take quadratic time and find the same matches.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be tried at all.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
# Names that announce a secret; tokens after them are the trees' positive examples.
NAMES = r"(?:password|passwd|pwd|secret|token|api[_-]?key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?"
NAMED = rf"(?i){NAMES}$"
CALLED = r"(?i)(?:phone|call|mobile|cell|fax|tel)[a-z]{0,4}[\s.:]{0,3}$"
# What is proposed: every long mixed token, every short value after a name, every number of 9 to
# 15 digits in groups, and every "name at host dot domain".  Each starts where a run of its
# characters starts, so that long runs take linear time.
GENERATORS = {
    "token": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{12,}+",
    "value": rf"(?i)(?<={NAMES})[^\s\"',;:=<>]{{4,11}}+(?![^\s\"',;:=<>])",
    "number": r"(?<![A-Za-z0-9+._%/-])\(?[0-9](?:[\x20().-]{0,2}[0-9]){8,14}+(?![A-Za-z0-9%/_@-])",
    "address": (r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]?(?:\x20at\x20|(?<=[\[(])at(?=[\])]))"
                r"[\])]?\x20?[A-Za-z0-9-]++(?:(?:\x20dot\x20|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++"),
}
KIND_OF = {"token": "secret", "value": "secret", "number": "local_phone", "address": "written_email"}
# What a text must hold for a generator to be tried at all.
GENERATOR_HINTS = {"token": "[0-9]", "value": rf"(?i){NAMES}", "number": r"[0-9][\x20().-]{0,2}[0-9]",
                   "address": r"(?i)[\x20\[(]dot[\x20\])]"}
FEATURES = ("length", "digits", "capitals", "switches", "variety", "signs", "longest_word",
            "longest_number", "last_word", "digits_before", "digits_after", "named", "called")
# At most this many announced tokens, other tokens and texts give examples.
EXAMPLES = 4000
PRECISION = 0.99


def located(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as ``(start, end, found)``, counted in code points.

    The pieces between matches and the matches themselves add up to the positions.
    """
    pieces = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start:int,end:int,found:string>>").alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.char_length(pair["piece"])
        end = begin + F.char_length(pair["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(F.slice(pieces, 1, F.size(found)).alias("piece"), found.alias("found"))
    return F.aggregate(pairs, start, add, lambda done: done["spans"])


def passes(kind: str, found: Column) -> Column:
    """The check that a match of a fixed kind must pass."""
    digits = F.regexp_replace(found, r"[^0-9]", "")
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        # Luhn: from the right, every second digit counts double, less 9 if above 9.
        values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
            i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
        ).otherwise(d.cast("int")))
        total = F.aggregate(values, F.lit(0), lambda a, b: a + b)
        return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans(kind: str, matches: Column) -> Column:
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"),
        m["end"].alias("end"), F.lit(kind).alias("kind")))


_NO_MATCHES = "array<struct<start:int,end:int,found:string>>"


def certain_matches(text: Column, kind: str) -> Column:
    """The matches of a fixed kind that pass its check."""
    found = F.filter(located(text, PATTERNS[kind]), lambda m: passes(kind, m["found"]))
    return F.when(text.rlike(HINTS[kind]), found).otherwise(F.array().cast(_NO_MATCHES))


def fixed_spans(text: Column) -> Column:
    """Spans of all fixed kinds, by start and then in the order of ``KINDS``."""
    found = [_spans(kind, certain_matches(text, kind)) for kind in PATTERNS]
    return F.array_sort(F.concat(*found))


def described(text: Column, form: str, match: Column) -> Column:
    """The features of one proposal: its own format, and the digits and names around it."""
    token, length = match["found"], F.char_length(match["found"]).cast("double")
    before = F.substring(text, F.greatest(match["start"] - 19, F.lit(1)),
                         F.least(match["start"], F.lit(20)))
    after = F.substring(text, match["end"] + 1, F.lit(20))
    return F.struct(
        F.lit(form).alias("form"),
        length.alias("length"),
        (F.regexp_count(token, F.lit("[0-9]")) / length).alias("digits"),
        (F.regexp_count(token, F.lit("[A-Z]")) / length).alias("capitals"),
        (F.regexp_count(token, F.lit("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]")) / length)
        .alias("switches"),
        (F.size(F.array_distinct(F.split(token, ""))) / length).alias("variety"),
        (F.regexp_count(token, F.lit("[^A-Za-z0-9]")) / length).alias("signs"),
        _longest(token, "[^A-Za-z]+").alias("longest_word"),
        _longest(token, "[^0-9]+").alias("longest_number"),
        F.char_length(F.regexp_extract(token, "[A-Za-z]*$", 0)).cast("double").alias("last_word"),
        F.regexp_count(before, F.lit("[0-9]")).cast("double").alias("digits_before"),
        F.regexp_count(after, F.lit("[0-9]")).cast("double").alias("digits_after"),
        before.rlike(NAMED).cast("double").alias("named"),
        before.rlike(CALLED).cast("double").alias("called"))


def _longest(token: Column, between: str) -> Column:
    return F.array_max(F.transform(F.split(token, between), F.char_length)).cast("double")


def proposed(text: Column, form: str) -> Column:
    """All spans that a generator proposes."""
    return F.when(text.rlike(GENERATOR_HINTS[form]), located(text, GENERATORS[form])).otherwise(
        F.array().cast(_NO_MATCHES))


def described_proposals(text: Column, form: str) -> Column:
    """The features of every span that a generator proposes."""
    return F.transform(proposed(text, form), lambda m: described(text, form, m))


@dataclass(frozen=True)
class ProposalModel:
    """Boosted trees for each form, with the score from which a proposal is selected.

    A form without examples of both classes, or that never reaches the wanted precision, has
    none and selects nothing.
    """

    forms: dict[str, tuple[GBTClassificationModel, float]]

    def choose(self, text: Column, form: str) -> Column:
        """The proposals of a form that count as personal data."""
        model, threshold = self.forms[form]

        def selected(match: Column) -> Column:
            features, score = described(text, form, match), F.lit(0.0)
            for tree, weight in zip(model.trees, model.treeWeights):
                score = score + _as_column(tree._java_obj.rootNode(), features) * F.lit(weight)
            return score >= threshold

        return F.filter(proposed(text, form), selected)


def _as_column(node, features: Column) -> Column:
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(features[FEATURES[split.featureIndex()]] <= split.threshold(),
                  _as_column(node.leftChild(), features)
                  ).otherwise(_as_column(node.rightChild(), features))


def _secret_forms(token: Column, turn: Column) -> Column:
    """Parts of a secret and of its digests as keys of other formats, and short ones after names."""
    digest = F.sha2(token, 256)
    mixed = F.regexp_replace(F.base64(F.unhex(digest)), "[+/=]", "")
    keys = F.transform(F.array(token, digest, F.upper(digest), mixed, mixed), lambda t, i: F.substring(
        t, F.lit(1), (12 + F.pmod(F.xxhash64(turn, i), F.char_length(t) - 11)).cast("int")))
    short = F.transform(F.array(digest, mixed, mixed), lambda t, i: F.concat(
        F.lit("password: "), F.substring(t, F.lit(20), (6 + F.pmod(F.xxhash64(turn, i), F.lit(6))).cast("int"))))
    return F.concat(keys, short)


def _phone_forms(phone: Column) -> Column:
    """A phone number without its sign, without its country, and in other groupings."""
    national = F.regexp_replace(phone, r"^\+[0-9]{1,3}[\x20.-]+", "")
    digits = F.regexp_replace(national, "[^0-9]", "")
    grouped = [F.regexp_replace(digits, "^([0-9]{3})([0-9]{3})", f"$1{sign}$2{sign}") for sign in "-. "]
    return F.array(F.substring(phone, F.lit(2), F.char_length(phone)), national, *grouped,
                   F.concat(F.lit("call "), digits))


def _email_forms(email: Column) -> Column:
    """An address written out in words, with its digits and without."""
    plain = F.regexp_replace(email, r"[.]?[0-9]+", "")
    return F.array(*[F.replace(F.replace(form, F.lit("@"), F.lit(at)), F.lit("."), F.lit(dot))
                     for form in (email, plain) for at, dot in ((" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"))])


def _harmless_forms(words: Column, turn: Column) -> Column:
    """Paths, names, codes, settings, numbers and phrases made of a text's own words and a number."""
    a, b, c = words[0], words[1], words[2]
    number = F.pmod(turn, F.lit(9973)).cast("string")
    code = F.upper(F.concat_ws("-", F.substring(a, 1, 3), number, F.substring(b, 1, 4), number))
    long = F.abs(F.xxhash64(turn)).cast("string")
    year = (1900 + F.pmod(turn, F.lit(130))).cast("string")
    return F.array(F.concat_ws("/", a, b, c, number), F.concat_ws("/", a, number, F.concat_ws("-", b, c)),
                   F.concat_ws("-", a, b, number), F.concat_ws("_", a, b, c, number), code,
                   F.concat(F.initcap(a), F.initcap(b), number),
                   F.concat(F.lit("password: "), a), F.concat(F.lit("token = "), F.lower(b)),
                   F.substring(long, 1, 12), F.concat_ws("-", year, F.lit("10"), F.lit("17 08")),
                   F.concat_ws(" ", year, year, year), F.concat_ws("-", year, year, year),
                   F.concat_ws(" ", a, F.lit("at"), b, F.lit("dot"), F.concat(c, c)),
                   F.concat_ws(" ", number, F.lit("at"), F.concat(b, number), F.lit("dot"), F.concat(c, c)))


def learn_proposals(docs: DataFrame, text: str = "text", examples: int = EXAMPLES,
                    precision: float = PRECISION) -> ProposalModel | None:
    """Train on proposals: announced and rewritten personal data against unannounced ones.

    Positive examples are tokens after a name such as ``api_key``, the same in other lengths and
    formats, and the certain phone numbers and addresses of the corpus in their uncertain forms.
    Tokens and numbers that nothing announces are negative, as are paths, codes, dates and phrases
    made of the words of texts.  At most ``examples`` of each source, those with the lowest
    hashes, are used.  Every third source is held out, and the threshold of a form is the lowest
    at which its held-out proposals reach ``precision``.  Without both classes there is no model.
    """
    whole, turn = F.col(text), F.col("turn")
    features = "struct<form:string," + ",".join(f"{name}:double" for name in FEATURES) + ">"

    def matches(source: str, column: Column, form: str | None) -> Column:
        found = F.transform(column, lambda m: F.struct(
            F.lit(source).alias("source"), m["found"].alias("found"),
            (described(whole, form, m) if form else F.lit(None)).cast(features).alias("f")))
        return F.coalesce(found, F.array().cast(f"array<struct<source:string,found:string,f:{features}>>"))

    # One search of all texts finds every natural example.
    natural = [matches(form, proposed(whole, form), form) for form in ("token", "number")]
    certain = [matches(kind, certain_matches(whole, kind), None) for kind in ("phone", "email")]
    pool = docs.select(F.xxhash64(whole).alias("place"), F.inline(F.concat(*natural, *certain))).select(
        "*", F.xxhash64("found").alias("turn")).checkpoint()

    def lowest(rows: DataFrame) -> DataFrame:
        return rows.orderBy("turn", "place").limit(examples)

    def described_in(rows: DataFrame, texts: Column, label: int) -> DataFrame:
        """Every proposal in the made-up ``texts`` of ``rows``, described."""
        made = rows.select("turn", F.explode(texts).alias("text"))
        parts = [described_proposals(F.col("text"), form) for form in GENERATORS]
        return made.select("turn", F.lit(label).alias("label"), F.inline(F.concat(*parts)))

    named = lowest(pool.where("source = 'token' AND f.named = 1")).checkpoint()
    # A secret may come again without its name.
    unnamed = pool.where("source = 'token' AND f.named = 0").join(
        named.select("found").distinct(), "found", "left_anti")
    words = F.regexp_extract_all(whole, F.lit("[A-Za-z]{3,}"), F.lit(0))
    place = F.pmod(turn, F.greatest(F.size("words") - 2, F.lit(1))).cast("int") + 1
    texts = (docs.select(words.alias("words"), F.xxhash64(whole).alias("turn")).where(F.size("words") >= 3)
             .select(F.slice("words", place, 3).alias("words"), "turn").orderBy("turn").limit(examples))
    parts = [rows.select("turn", F.lit(label).alias("label"), "f.*") for rows, label in (
        (named, 1), (lowest(pool.where("source = 'number' AND f.called = 1")), 1), (lowest(unnamed), 0),
        (lowest(pool.where("source = 'number' AND f.called = 0")), 0))]
    parts += [described_in(named, _secret_forms(F.col("found"), turn), 1),
              described_in(lowest(pool.where("source = 'phone'")), _phone_forms(F.col("found")), 1),
              described_in(lowest(pool.where("source = 'email'")), _email_forms(F.col("found")), 1),
              described_in(texts, _harmless_forms(F.col("words"), turn), 0)]
    seen = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        reduce(DataFrame.union, parts)).select("turn", "label", "form", "features").coalesce(8).checkpoint()
    forms = {}
    for form in GENERATORS:
        fitted = fit_form(seen.where(F.col("form") == form), precision)
        if fitted is not None:
            forms[form] = fitted
    return ProposalModel(forms) if forms else None


def fit_form(rows: DataFrame, precision: float) -> tuple[GBTClassificationModel, float] | None:
    """Trees for one form, and the lowest score that selects held-out rows with ``precision``."""
    held_out = F.pmod("turn", F.lit(3)) == 0
    train = rows.where(~held_out)
    if train.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxDepth=3, maxIter=5, seed=7, labelCol="label").fit(train)
    margin = vector_to_array("rawPrediction")[1] / 2  # the raw prediction is twice the score
    scored = (trees.transform(rows.where(held_out)).groupBy(margin.alias("score"))
              .agg(F.count("*"), F.sum("label")).collect())
    kept, right, threshold = 0, 0, None
    for score, count, positive in sorted(scored, reverse=True):
        kept, right = kept + count, right + positive
        if score > 0 and right >= precision * kept:
            threshold = score
    # Sums of the same trees may differ in their last digits.
    return None if threshold is None else (trees, threshold - 1e-9)


def find_spans(docs: DataFrame, model: ProposalModel | None, text: str = "text",
               output: str = "spans") -> DataFrame:
    """``docs`` with an array of ``(start, order, end, kind)`` for all that was found.

    Positions count code points and ``end`` is exclusive; spans of different kinds may
    overlap.  NULL and empty texts have none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    spans = fixed_spans(whole)
    if model is not None:
        chosen = [_spans(KIND_OF[form], model.choose(whole, form)) for form in model.forms]
        spans = F.array_sort(F.array_distinct(F.concat(spans, *chosen)))
    return docs.withColumn(output, spans)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlaps become one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(done: Column, span: Column) -> Column:
        part = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]),
                        F.lit("["), F.upper(span["kind"]), F.lit("]"))
        inside = span["start"] < done["at"]
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(inside, done["parts"]).otherwise(
                            F.concat(done["parts"], F.array(part))).alias("parts"))

    def close(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""),
                        F.substring(text, done["at"] + 1, F.char_length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, close)).otherwise(text)
