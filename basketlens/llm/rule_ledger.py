"""Quality rules as a ledger: measure once, store which rules fail as bits, decide later.

``ledger`` evaluates every rule once for every whole text and keeps the measurements and one bit for
each failed rule. A policy is a named, versioned choice of rules; ``apply_policy`` needs the bits only,
so a new version re-reads no text. ``ablations`` tells what each rule of a policy costs: the ledger is
reduced to one row for each combination of bits, and those few rows answer every question.

All steps are Spark expressions and aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\x0b\f\r"

# Rules by name; a rule's place is its bit. New rules go to the end, so that old ledgers stay valid.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 6 * n_lines",
    "exclamations": "2 * n_exclamations > n_words",
    "long_words": "word_chars > 20 * n_words",
    "short_words": "word_chars < 2 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """Documents that fail any of ``rules`` are rejected."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_words"))
WEB_TEXT = Policy("web_text", 1, tuple(RULES))


def _signs(text: Column, signs: str) -> Column:
    return sum((F.length(text) - F.length(F.replace(text, F.lit(s), F.lit(""))) for s in signs), F.lit(0))


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measurements of each text and ``failed``, the bits of the rules it breaks.

    Words are runs of characters other than ASCII white space. ``n_repeat_words`` counts the words that
    lie in a window of five words which occurs twice or more in the text. A null or empty text has no
    words, and so fails ``few_words`` alone. Existing columns of these names are replaced.
    """
    free = "_" * (1 + max(map(len, docs.columns)))  # longer than any name in use
    text, words, windows, order = (F.col(f"{free}{n}") for n in ("text", "words", "windows", "order"))
    rows = docs.withColumn(f"{free}text", F.coalesce(F.col(text_col), F.lit("")))
    rows = rows.withColumn(f"{free}words", F.array_remove(F.split(text, f"[{_SPACE}]+"), ""))
    rows = rows.withColumn(f"{free}windows", F.when(F.size(words) > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))))
    # texts without a repeated window, by far the most, are not sorted
    rows = rows.withColumn(f"{free}order", F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(
        F.transform(windows, lambda hash_, i: F.struct(hash_.alias("hash"), i.alias("at"))))))
    twice = F.filter(order, lambda e, k: (e["hash"] == F.get(order, k - 1)["hash"]) | (e["hash"] == F.get(order, k + 1)["hash"]))
    starts = F.col(f"{free}starts")
    rows = rows.withColumn(f"{free}starts", F.sort_array(F.transform(twice, lambda e: e["at"])))
    covered = F.zip_with(starts, F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1))),
                         lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    rows = rows.withColumn(f"{free}lines", lines)
    lines = F.col(f"{free}lines")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": _signs(text, SYMBOLS),
        "n_exclamations": _signs(text, "!"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)),
    }
    kept = [c for c in docs.columns if c not in {*counts, "failed"}]
    rows = rows.select(*(F.col(f"`{c}`") for c in kept), *(c.cast("bigint").alias(n) for n, c in counts.items()))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("bigint") for bit, rule in enumerate(RULES.values())]
    return rows.withColumn("failed", sum(bits[1:], bits[0]))


def passes(policy: Policy) -> Column:
    """Whether a row of the ledger breaks no rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(rows: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of ``policy``: documents that break it, and those that only it rejects.

    (policy, version, rule, n_failed, n_only): dropping the rule would bring back ``n_only`` documents.
    An empty ledger gives counts of 0.
    """
    bits = rows.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = [F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("bigint").alias("bit")) for rule in policy.rules]
    counted = lambda hit, name: F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias(name)
    wanted = rows.sparkSession.range(1).select(F.explode(F.array(*rules)).alias("r")).select("r.*")
    return (wanted.join(bits, F.col("bits").bitwiseAND(F.col("bit")) != 0, "left").groupBy("rule")
            .agg(counted(F.col("bits").isNotNull(), "n_failed"), counted(F.col("bits") == F.col("bit"), "n_only"))
            .select(F.lit(policy.name).alias("policy"), F.lit(policy.version).alias("version"), "rule", "n_failed", "n_only"))
