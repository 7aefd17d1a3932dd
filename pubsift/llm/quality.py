"""Quality rules: text statistics as columns, and decision lists learned from them.

Everything here is DataFrame functions: statistics are array expressions over
a document's words, learning reads histograms of labelled statistics, and the
learned list becomes one conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space between words, and a character that makes up a word.
SPACE, WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
# Learning: bins per statistic, conditions per rule, rules, and the least
# labelled documents and share of bad ones that justify a rule.
BINS = 32
CONDITIONS = 3
RULES = 8
LEAST_COVERED = 10
LEAST_PRECISION = 0.9


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the statistics of it as long columns.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words inside three-word windows found at least twice.
    NULL counts as an empty text.  Columns of ``docs`` with these names are
    replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in {*names, text}]
    words = F.filter(F.split(body, SPACE), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD))
    cut = docs.select(*kept, body.alias("_text"), words.alias("_words"), lines.alias("_lines"))
    windows = F.transform(F.col("_words"), lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    # Windows that run past the end are cut off.
    whole = F.slice(windows, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))
    counted = cut.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        whole.alias("_windows"),
    )
    # Sorted by hash, a repeated window stands beside its equal.
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    sorted_windows = counted.withColumn("_placed", F.when(repeats, placed)).drop("_windows")
    twins = F.filter(
        F.transform(
            "_placed",
            lambda w, i: F.when(
                (w["h"] == F.get("_placed", i - 1)["h"]) | (w["h"] == F.get("_placed", i + 1)["h"]), w["i"]
            ),
        ),
        lambda i: i.isNotNull(),
    )
    starts = sorted_windows.withColumn("_starts", F.array_sort(twins)).drop("_placed")
    # Each repeated window adds the words up to the next one, three at most.
    added = F.transform("_starts", lambda s, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - s, F.lit(3))))
    covered = F.aggregate(added, F.lit(0), lambda a, b: a + b)
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_starts")


def per_word_features() -> dict[str, Column]:
    """What rules compare with thresholds: shares and averages of the statistics."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "dup_lines_per_word": F.col("n_dup_lines") / words,
        "repeat_share": F.col("n_repeat_words") / words,
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self, features: dict[str, Column]) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


def holds(rule: list[Condition], features: dict[str, Column]) -> Column:
    """True where all conditions of a rule hold."""
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column(features)
    return out


def _best_condition(rows: DataFrame, features: dict[str, Column], cuts: dict[str, list[float]], bad: float, good: float) -> Condition | None:
    """The condition that gains most over the rows' present mix, from one histogram per feature."""
    binned = F.array(
        *[
            F.struct(F.lit(name).alias("feature"), sum((F.when(features[name] > c, 1).otherwise(0) for c in cuts[name]), F.lit(0)).alias("bin"))
            for name in features
            if cuts[name]
        ]
    )
    # At most features x bins rows, whatever the input.
    counts = rows.select("good", F.explode(binned).alias("b")).groupBy("b.feature", "b.bin").agg(F.sum("good").alias("good"), F.count("*").alias("n")).collect()
    best, gain = None, 1e-9
    base = bad / max(bad + good, 1)
    for name, edges in cuts.items():
        own = {r["bin"]: (r["n"] - r["good"], r["good"]) for r in counts if r["feature"] == name}
        for k, edge in enumerate(edges):
            low = [sum(v[i] for b, v in own.items() if b <= k) for i in (0, 1)]
            for above, (p, n) in ((False, low), (True, (bad - low[0], good - low[1]))):
                # Bad documents kept times the rise of their share.
                if p + n >= LEAST_COVERED and (value := p * (p / (p + n) - base)) > gain:
                    best, gain = Condition(name, above, edge), value
    return best


def learn_rules(labelled: DataFrame, good: str = "good") -> list[list[Condition]]:
    """Rules that reject documents, learned by sequential covering.

    ``labelled`` has the statistics of ``text_statistics`` and ``good``, 1 or
    0.  Half of the rows grow a rule, condition by condition; the other half
    prunes its last conditions while that does not lower its precision there.
    Rows that a rule covers are set aside for the next.  Learning ends when a
    rule covers too few rows or too many good ones; without labels there are
    no rules.
    """
    features = per_word_features()
    rows = labelled.where(F.col(good).isNotNull()).select(
        *[c.alias(n) for n, c in features.items()], F.col(good).cast("long").alias("good"), (F.pmod(F.xxhash64(*features.values()), F.lit(2)) == 0).alias("grows")
    )
    features = {n: F.col(n) for n in features}
    shares = [i / BINS for i in range(1, BINS)]
    found = rows.agg(*[F.percentile_approx(n, shares, 1000).alias(n) for n in features]).first()
    cuts = {n: sorted(set(found[n] or [])) for n in features}
    rules: list[list[Condition]] = []

    def mix(part: DataFrame) -> tuple[int, int]:
        r = part.agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")).first()
        return r["n"] - r["good"], r["good"]

    left = rows
    while len(rules) < RULES:
        growing, rule = left.where("grows"), []
        while len(rule) < CONDITIONS:
            bad, ok = mix(growing)
            if not bad or not ok:
                break
            condition = _best_condition(growing, features, cuts, bad, ok)
            if condition is None:
                break
            rule.append(condition)
            growing = growing.where(condition.column(features))
        if not rule:
            break
        # One pass counts what each shorter form of the rule covers among the rows held back.
        forms = [rule[: k + 1] for k in range(len(rule))]
        held = left.where("NOT grows").agg(
            *[F.count_if(holds(f, features)).alias(f"n{k}") for k, f in enumerate(forms)],
            *[F.count_if(holds(f, features) & (F.col("good") == 0)).alias(f"bad{k}") for k, f in enumerate(forms)],
        ).first()
        precision = [held[f"bad{k}"] / max(held[f"n{k}"], 1) for k in range(len(forms))]
        best = max(range(len(forms)), key=lambda k: (precision[k], -k))
        if held[f"n{best}"] < LEAST_COVERED // 2 or precision[best] < LEAST_PRECISION:
            break
        rules.append(forms[best])
        left = left.where(~holds(forms[best], features))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """Number of the first rule that a document meets, from 1, as one conditional expression; 0 if none."""
    features, out = per_word_features(), None
    for number, rule in enumerate(rules, 1):
        test = holds(rule, features)
        out = F.when(test, number) if out is None else out.when(test, number)
    return F.lit(0) if out is None else out.otherwise(0)
