"""Find and redact personal data in whole texts.

High-recall patterns propose spans, which may overlap. Spans that pass the
exact format rule of their kind always count, and so do phone numbers that a
plus sign or a word such as "call" before them gives away. Boosted trees,
trained on these, then judge the rest by format and context.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.llm.words import free_name
from outreach.session import materialize

KINDS = ("email", "ip", "card", "phone")
# The patterns of the four kinds. Possessive quantifiers and the look-behind
# only save time: they skip starts that can't match. The last proposes shorter
# phone numbers, without a plus sign or with other numbers next to them.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local": r"(?<![0-9+.-])(?:\+[0-9]{1,3}[\x20.-]?)?\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9-])",
}
CONTEXT = 24  # characters before a span
HINTS = r"(?i)(?:phone|call|tel|fax|mobile|card|visa|mail|contact|address|server|host|ip)[^A-Za-z0-9]*$"
PHONE_HINTS = r"(?i)\b(?:phone|telephone|call|tel|fax|mobile)(?: (?:number|no|me|us|at|on))*[^A-Za-z0-9]*$"
SAMPLE_SPANS = 20_000
PRECISION = 0.95
FEATURES = ("digits", "letters", "breaks", "length", "plus", "bracket", "dots", "at_sign", "hint", "after_letter", "after_digit", "after_mark", "kind_no")


def _spans_of(kind: str, pattern: str) -> str:
    """SQL for the matches of one pattern with their places. What lies between
    matches gives the places; matches too short to matter aren't kept."""
    least = {"card": 8, "phone": 8}.get(kind, 1)
    named = "local" if kind == "local" else kind
    keep = f"char_length(x.hit) >= {least}"
    span = (f"named_struct('start', s.at + char_length(x.gap), 'end', s.at + char_length(x.gap) + char_length(x.hit),"
            f" 'source', '{named}', 'hit', x.hit, 'before', right(x.gap, {CONTEXT}))")
    none = "cast(array() AS array<struct<start:int,end:int,source:string,hit:string,before:string>>)"
    return (f"if(text RLIKE r'{pattern}', aggregate(zip_with(split(text, r'{pattern}', -1), regexp_extract_all(text, r'{pattern}', 0),"
            f" (gap, hit) -> struct(gap, hit)), struct(0 AS at, {none} AS found),"
            f" (s, x) -> if(x.hit IS NULL, s, named_struct('at', s.at + char_length(x.gap) + char_length(x.hit),"
            f" 'found', if({keep}, array_append(s.found, {span}), s.found))), s -> s.found), {none})")


LUHN = ("aggregate(sequence(1, char_length(number)), 0, (total, i) -> total + if(i % 2 = 1, 1, 2) * int(substr(number, -i, 1))"
        " - if(i % 2 = 0 AND substr(number, -i, 1) > '4', 9, 0)) % 10 = 0")
PASSES = f"""CASE source WHEN 'email' THEN true
  WHEN 'ip' THEN forall(split(hit, '[.]'), x -> char_length(ltrim('0', x)) <= 3 AND int(right(x, 3)) <= 255)
  WHEN 'card' THEN char_length(number) BETWEEN 12 AND 19 AND {LUHN}
  WHEN 'phone' THEN char_length(number) BETWEEN 9 AND 15
  ELSE false END"""
LOOKS_RIGHT = f"""passes OR (source = 'local' AND char_length(number) BETWEEN 9 AND 15
  AND (startswith(hit, '+') OR before RLIKE r'{PHONE_HINTS}'))"""


def proposed(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """A row for each proposed span: ``keys``, place, kind, whether it passes
    its kind's exact rule, whether it looks right, which the trees learn, and the
    features that they see."""
    digits = F.expr(f"translate(`{text}`, '0123456789@', '') <> `{text}`")
    found = ", ".join(_spans_of(kind, pattern) for kind, pattern in PATTERNS.items())
    rows = docs.where(digits).select(*keys, F.col(text).alias("text")).selectExpr(*keys, f"inline(concat({found}))")
    rows = rows.withColumn("number", F.regexp_replace("hit", "[^0-9]", ""))
    rows = rows.withColumn("passes", F.expr(PASSES)).withColumn("kind", F.expr("if(source = 'local', 'phone', source)"))
    order = ", ".join(f"'{k}'" for k in (*KINDS, "local"))
    return rows.selectExpr(
        *keys, "start", "end", "kind", "passes", f"{LOOKS_RIGHT} AS looks_right",
        "double(char_length(number)) AS digits", "double(char_length(regexp_replace(hit, '[^A-Za-z]', ''))) AS letters",
        "double(char_length(regexp_replace(hit, '[^ -]', ''))) AS breaks", "double(char_length(hit)) AS length",
        "double(startswith(hit, '+')) AS plus", "double(contains(hit, '(')) AS bracket",
        "double(char_length(regexp_replace(hit, '[^.]', ''))) AS dots", "double(contains(hit, '@')) AS at_sign",
        f"double(before RLIKE r'{HINTS}') AS hint", "double(before RLIKE '[A-Za-z]$') AS after_letter",
        "double(before RLIKE '[0-9]$') AS after_digit", "double(before RLIKE r'[^A-Za-z0-9\\s]$') AS after_mark",
        f"double(array_position(array({order}), source)) AS kind_no")


@dataclass
class SpanModel:
    """The trees, and the probability from which each kind's spans count."""

    trees: GBTClassificationModel | None
    least: dict[str, float]

    def chosen(self, spans: DataFrame) -> DataFrame:
        """The spans to redact: those that look right, and those that score enough."""
        if not self.least:
            return spans.where("looks_right").drop(*FEATURES)
        scored = _scored(self.trees, spans)
        limits = " ".join(f"WHEN '{kind}' THEN {value!r}D" for kind, value in self.least.items())
        return scored.where(f"looks_right OR probability >= CASE kind {limits} ELSE 2D END").drop("probability")


def _scored(trees: GBTClassificationModel, spans: DataFrame) -> DataFrame:
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(spans)
    return trees.transform(ready).withColumn("probability", vector_to_array("probability")[1]).drop(
        *FEATURES, "features", "rawPrediction", "prediction")


def train(spans: DataFrame, sample: int = SAMPLE_SPANS, precision: float = PRECISION) -> SpanModel:
    """Learn from at most ``sample`` proposed spans which ones look right.

    Each kind gives an equal share of the sample, picked by a hash of document
    and place, so that neither a common format nor a common kind fills it.
    Then all spans are scored, and each kind gets the lowest threshold from
    which at least ``precision`` of its spans look right. A kind that never
    gets there adds nothing, nor does any if all or no spans look right.
    """
    some = spans.select("kind", F.col("looks_right").cast("double").alias("label"), *FEATURES, F.xxhash64("id", "text_key", "start", "kind_no").alias("turn"))
    rows = [r for kind in KINDS for r in some.where(F.col("kind") == kind).orderBy("turn").limit(sample // len(KINDS)).collect()]
    if len({r["label"] for r in rows}) < 2:
        return SpanModel(None, {})
    kept = spans.sparkSession.createDataFrame(rows, some.schema).coalesce(1)
    trees = GBTClassifier(maxIter=8, maxDepth=4, seed=7).fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(kept))
    steps = _scored(trees, spans).groupBy("kind", F.floor(F.col("probability") * 100).alias("step")).agg(
        F.count_if("looks_right").alias("right"), F.count("*").alias("all")).collect()
    least = {}
    for kind in KINDS:
        right = total = 0
        for row in sorted((r for r in steps if r["kind"] == kind), key=lambda r: -r["step"]):
            right, total = right + row["right"], total + row["all"]
            if right >= precision * total:
                least[kind] = row["step"] / 100
    return SpanModel(trees, least)


def find(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All personal data of every document.

    Returns a row per document: ``key``, ``text_key`` (a hash of the text) and
    ``spans``, an array of ``start``, ``end`` (characters, end exclusive),
    ``kind`` and ``passes`` (by exact rule), in order of start and kind. A span
    that doesn't pass is left out where it overlaps one that does.
    Null and empty texts have none. Equal rows get equal results.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    spans = materialize(proposed(rows, ["id", "text_key"]).distinct(), "personal-data-spans")
    picked = train(spans).chosen(spans)
    one = F.struct("start", F.expr(f"array_position(array({', '.join(repr(k) for k in KINDS)}), kind)").alias("no"), "end", "kind", "passes")
    found = picked.groupBy("id", "text_key").agg(F.array_sort(F.collect_set(one)).alias("found"))
    found = found.withColumn("sure", F.expr("filter(found, x -> x.passes)"))
    found = found.selectExpr("id AS found_id", "text_key AS found_key", """transform(filter(found, x -> x.passes OR NOT exists(sure,
        y -> x.start < y.end AND y.start < x.end)), x -> struct(x.start, x.end, x.kind, x.passes)) AS spans""")
    both = rows.select("id", "text_key").join(found, F.expr("id <=> found_id AND text_key = found_key"), "left")
    return both.select(F.col("id").alias(key), "text_key", F.coalesce("spans", F.expr("array()")).alias("spans"))


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace every span found by its kind in brackets, such as ``[email]``.
    All columns and rows stay; texts without personal data are unchanged.
    Overlapping spans become one, named after the first."""
    own, text_key, spans = (free_name(name, docs.columns) for name in ("_id", "_key", "_spans"))
    found = find(docs, key, text).where("size(spans) > 0").distinct().select(F.col(key).alias(own), F.col("text_key").alias(text_key), F.col("spans").alias(spans))
    joined = docs.join(found, docs[key].eqNullSafe(found[own]) & (F.xxhash64(text) == F.col(text_key)), "left")
    cut = f"""aggregate(`{spans}`, struct(0 AS at, cast(array() AS array<string>) AS parts), (s, x) -> if(x.start < s.at,
        named_struct('at', greatest(s.at, x.end), 'parts', s.parts),
        named_struct('at', x.end, 'parts', array_append(s.parts, concat(substr(`{text}`, s.at + 1, x.start - s.at), '[', x.kind, ']')))),
        s -> concat(array_join(s.parts, ''), substr(`{text}`, s.at + 1)))"""
    return joined.withColumn(text, F.expr(f"if(`{spans}` IS NULL, `{text}`, {cut})")).select(*docs.columns)
