"""Finds personal data in texts, with DataFrame functions only.

Emails, IP addresses, payment cards and phone numbers have a form of their own.
They are also the seeds that lead to identifiers without one: the word before
an entity is a lexical pattern, and a pattern that mostly precedes personal
data marks what else follows it, such as a customer number after "contact:".
Patterns and the tokens they precede form a graph. Scores pass from the seeds to
patterns, from these to unseen tokens, and from those to further patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.tables import read_table
from staylens.session import saved_table

# Kinds in the order in which spans with the same start are listed. No quantifier gives back what it took, and no match
# starts inside a run that failed as a whole, so that the time stays in proportion to the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LEARNED = "id"
# Tokens that may be identifiers: at least four digits.
CANDIDATE = r"(?<!\S)(?:[^\s0-9]*+[0-9]){4}\S*+"
CONTEXT_CHARS = 64

MIN_INSTANCES = 3  # different tokens that a pattern must precede
MIN_CONFIDENCE = 0.6  # share of a pattern's occurrences that must precede personal data
# Rounds end when they raise the summed scores by no more than this share.
SETTLED = 1e-4
# So many patterns, each of at most CONTEXT_CHARS characters, are sent to all tasks; more are joined by a shuffle.
BROADCAST_PATTERNS = 500_000

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_BLOCK = 500


def _is_valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _totals(steps: Column, start: Column) -> Column:
    """``start`` and the running totals of ``steps`` from there on."""
    return F.aggregate(steps, F.array(start), lambda done, step: F.concat(done, F.array(F.element_at(done, -1) + step)))


def _with_matches(docs: DataFrame, name: str, pattern: str) -> DataFrame:
    """Adds an array of (start, end, match) for the leftmost matches of a pattern in ``text`` that don't overlap.

    Positions are sums of the lengths of matches and of what lies between them.
    The sums are taken in blocks, so that texts with many matches stay cheap.
    """
    may_match = F.col("text").contains("@") if "@" in pattern else F.col("text").rlike("[0-9]")
    docs = docs.withColumns({
        "_found": F.when(may_match, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>")),
        "_gaps": F.when(may_match, F.split("text", pattern, -1)).otherwise(F.array().cast("array<string>")),
    })
    docs = docs.withColumn("_steps", F.zip_with("_found", F.slice("_gaps", 1, F.size("_found")), lambda m, g: F.length(m) + F.length(g)))
    docs = docs.withColumn("_blocks", F.transform(
        F.expr(f"sequence(0, (size(_steps) - 1) div {_BLOCK})"), lambda b: F.slice("_steps", b * _BLOCK + 1, _BLOCK)
    ))
    offsets = _totals(F.transform("_blocks", lambda b: F.aggregate(b, F.lit(0), lambda a, x: a + x)), F.lit(0))
    ends = F.flatten(F.zip_with("_blocks", F.slice(offsets, 1, F.size("_blocks")), lambda b, o: F.slice(_totals(b, o), 2, _BLOCK)))
    spans = F.zip_with("_found", ends, lambda m, e: F.struct((e - F.length(m)).alias("start"), e.alias("end"), m.alias("match")))
    return docs.withColumn(name, spans).drop("_found", "_gaps", "_steps", "_blocks")


def _entities(kind: str) -> Column:
    """The valid matches of a kind as (start, order, end, kind)."""
    valid = F.filter(f"_{kind}", lambda s: _is_valid(kind, s["match"]))
    order = F.lit(list(PATTERNS).index(kind)).alias("order")
    return F.transform(valid, lambda s: F.struct(s["start"], order, s["end"], F.lit(kind).alias("kind")))


def _with_base_spans(docs: DataFrame) -> DataFrame:
    """Adds ``_base``: (start, order, end, kind) of all entities with a form of their own, sorted. Null texts become empty."""
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    for kind, pattern in PATTERNS.items():
        docs = _with_matches(docs, f"_{kind}", pattern)
    return docs.withColumn("_base", F.array_sort(F.concat(*map(_entities, PATTERNS)))).drop(*(f"_{kind}" for kind in PATTERNS))


def _instance(span: Column, is_seed: bool) -> Column:
    """A token with the word before it; without one, or after a word with digits, it has no pattern."""
    start, end = span["start"], span["end"]
    before = F.substring("text", F.greatest(start - CONTEXT_CHARS + 1, F.lit(1)), F.least(start, F.lit(CONTEXT_CHARS)))
    word = F.lower(F.regexp_extract(before, r"(\S+)\s*$", 1))
    return F.struct(
        start.alias("start"), end.alias("end"), F.substring("text", start + 1, end - start).alias("token"),
        F.when(word.rlike(r"\p{L}") & ~word.rlike("[0-9]"), word).alias("pattern"), F.lit(is_seed).alias("is_seed"),
    )


def _instances(docs: DataFrame) -> DataFrame:
    """(text_key, start, end, token, pattern, is_seed) of every entity and every other token that may be an identifier."""
    docs = _with_matches(docs, "_tokens", CANDIDATE)
    free = F.filter("_tokens", lambda t: ~F.exists("_base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    both = F.concat(F.transform("_base", lambda s: _instance(s, True)), F.transform(free, lambda s: _instance(s, False)))
    return docs.select("text_key", F.inline(both))


def score_patterns(instances: DataFrame, texts: DataFrame) -> DataFrame:
    """(token, score) of tokens that aren't seeds but follow patterns of high confidence.

    A pattern's confidence is the share of all its occurrences in ``texts``
    that precede personal data, each counted by its token's score. A token's
    score is the confidence of its best pattern; seeds have 1. Each round can make
    further patterns confident, which lead to further tokens; rounds go on
    until the scores settle.
    """
    edges = saved_table(
        instances.where("pattern is not null").groupBy("pattern", "token").agg(F.count("*").alias("n"), F.max("is_seed").alias("is_seed")),
        "pattern-graph",
    )
    frequent = saved_table(edges.groupBy("pattern").count().where(F.col("count") >= MIN_INSTANCES).select("pattern"), "patterns")
    if frequent.count() <= BROADCAST_PATTERNS:
        frequent = F.broadcast(frequent)
    words = texts.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("pattern"))
    totals = saved_table(words.join(frequent, "pattern", "left_semi").groupBy("pattern").agg(F.count("*").alias("total")), "pattern-totals")
    edges = saved_table(edges.join(totals, "pattern"), "counted-patterns")
    scored, before = edges.withColumn("score", F.col("is_seed").cast("double")), 0.0
    while True:
        confidence = scored.groupBy("pattern").agg(F.least(F.lit(1.0), F.sum(F.col("n") * F.col("score")) / F.max("total")).alias("confidence"))
        best = (
            edges.join(confidence.where(F.col("confidence") >= MIN_CONFIDENCE), "pattern")
            .groupBy("token").agg(F.max("confidence").alias("best"))
        )
        scored = edges.join(best, "token", "left").withColumn("score", F.when(F.col("is_seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))).drop("best")
        # Scores only rise. A round without a new token and hardly higher scores is the last.
        scored = saved_table(scored, "scored-patterns")
        reached = scored.agg(F.sum("score") + F.count_if(F.col("score") > 0)).first()[0] or 0.0
        if reached <= before * (1 + SETTLED):
            break
        before = reached
    return scored.where(~F.col("is_seed") & (F.col("score") > 0)).groupBy("token").agg(F.max("score").alias("score"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Adds ``base_spans`` and ``spans`` to documents with a ``text`` column.

    Both are arrays of (start, order, end, kind), sorted, in code points with
    the end exclusive; ``spans`` also holds identifiers learned from their
    context. A null text has none. Repeated rows each get their own result;
    columns named ``base_spans``, ``spans`` or ``text_key`` are replaced.
    """
    docs = docs.withColumn("text_key", F.md5("text"))
    based = _with_base_spans(docs.select("text_key", "text"))
    instances = saved_table(_instances(based), "identifiers")
    tokens = score_patterns(instances, docs.select("text"))
    learned = (
        instances.where(~F.col("is_seed")).join(tokens, "token")
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("start", F.lit(len(PATTERNS)).alias("order"), "end", F.lit(LEARNED).alias("kind"))).alias("_learned"))
    )
    found = _with_base_spans(docs.withColumn("_original", F.col("text"))).join(learned, "text_key", "left")
    return (
        found.withColumns({"text": F.col("_original"), "base_spans": F.col("_base")})
        .withColumn("spans", F.when(F.col("_learned").isNull(), F.col("_base")).otherwise(F.array_sort(F.concat("_base", "_learned"))))
        .drop("_original", "_base", "_learned", "text_key")
    )


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind, such as [EMAIL]; spans that overlap the one before are merged into it."""
    done = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] < a["at"], a["out"]).otherwise(
                F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
            ).alias("out"),
        ),
        lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, done).otherwise(text)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many entities of each kind it has, and where all its personal data lies."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind) for kind in PATTERNS),
        F.sha2(span_list(F.col("base_spans")), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )
