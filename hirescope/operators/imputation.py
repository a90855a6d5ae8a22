"""Salary imputation for postings without a parsed salary.

A posting whose salary text is missing, unknown-unit or malformed gets a
predicted monthly salary from postings like it. City, industry, title,
experience and education each raise or lower pay by a factor of their own:

    salary = typical salary * city factor * industry factor * ...

On a logarithmic scale the factors are added, and each is the mean of what the
other labels leave unexplained, fitted in turns. A mean is pulled towards zero
with a prior weight of k postings, sum / (count + k), where k is the variance
within groups divided by the variance between them. So rare labels count
little, and labels that differ by no more than chance are left out. The
prediction is the typical salary, not the mean, which few high ones raise.

Training postings are first reduced to one row per combination of labels. Each
turn is one grouped aggregation of those rows with map-side combining, so a
city holding a third of the postings is an ordinary key; prediction is one
equi-join per label.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold
from ..session import materialize

LABELS = ("city", "industry", "title", "experience", "education")
TURNS = 2  # later turns change held-out errors by about a hundredth
CHANCE = 2.0  # standard errors by which groups may differ and still count as equal


def _features(postings: DataFrame) -> DataFrame:
    return postings.select("posting_id", "salary_status", "annual_min", "annual_max",
                           *[fold(c).alias(f"_f_{c}") for c in LABELS])


def _with_factors(rows: DataFrame, factors: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with _n_<label> and _e_<label>, the training postings and the logarithmic factor of its labels."""
    for label, table in factors.items():
        rows = rows.join(table, rows[f"_f_{label}"].eqNullSafe(table[f"_k_{label}"]), "left")
    return rows


def _explained(mean: float, factors: dict[str, DataFrame]) -> Column:
    return sum((F.coalesce(F.col(f"_e_{label}"), F.lit(0.0)) for label in factors), F.lit(mean))


def _prior_weight(groups: DataFrame) -> float | None:
    """Prior weight in postings from an analysis of variance; None when groups differ by chance only."""
    r = groups.agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q"),
                   F.sum(F.col("s") * F.col("s") / F.col("n")).alias("by_groups"),
                   F.sum(F.col("n").cast("double") * F.col("n")).alias("n2")).first()
    freedom = r.groups - 1
    if freedom < 1 or r.n <= r.groups:
        return None
    within = max(0.0, r.q - r.by_groups) / (r.n - r.groups)
    between = r.by_groups - r.s * r.s / r.n
    if between <= within * (freedom + CHANCE * math.sqrt(2 * freedom)):
        return None
    return within * (r.n - r.n2 / r.n) / (between - freedom * within)


def fit_salary_model(known: DataFrame) -> dict:
    """Typical salary and the factors of all labels, from the postings with a parsed salary range."""
    pay = F.log1p((F.col("annual_min") + F.col("annual_max")) / F.lit(24.0))
    rows = _features(known).where("salary_status = 'ok'").withColumn("_y", pay)
    cells = materialize(rows.groupBy(*[f"_f_{c}" for c in LABELS]).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_y").alias("s"), F.sum(F.col("_y") * F.col("_y")).alias("q")), "salary_training")
    total = cells.agg(F.sum("n").alias("n"), F.sum("s").alias("s")).first()
    mean = total["s"] / total["n"] if total["n"] else 0.0
    factors: dict[str, DataFrame] = {}
    for label in LABELS * TURNS:
        others = {name: table for name, table in factors.items() if name != label}
        x, n, s = F.col("_x"), F.col("n"), F.col("s")
        groups = materialize(_with_factors(cells, others).withColumn("_x", _explained(mean, others))
                             .groupBy(F.col(f"_f_{label}").alias(f"_k_{label}")).agg(
            F.sum("n").alias("n"), F.sum(s - n * x).alias("s"), F.sum(F.col("q") - 2 * x * s + n * x * x).alias("q")), "salary_factors")
        weight = _prior_weight(groups)
        effect = F.lit(0.0) if weight is None else s / (n + F.lit(weight))
        factors[label] = groups.select(f"_k_{label}", n.alias(f"_n_{label}"), effect.alias(f"_e_{label}"))
    return {"mean": mean, "rows": total["n"] or 0, "factors": factors}


def predict_salary(model: dict, targets: DataFrame) -> DataFrame:
    """(posting_id, predicted_salary, basis, support) for each target posting.

    basis is how many of its labels have training rows; support is the row
    count of the rarest of them (of all training rows when there is none).
    """
    counts = [F.col(f"_n_{label}") for label in LABELS]
    return _with_factors(_features(targets), model["factors"]).select(
        "posting_id", F.round(F.expm1(_explained(model["mean"], model["factors"]))).cast("long").alias("predicted_salary"),
        sum((c.isNotNull().cast("int") for c in counts), F.lit(0)).alias("basis"),
        F.coalesce(F.least(*counts), F.lit(model["rows"])).cast("long").alias("support"))


def salary_imputation(postings: DataFrame) -> DataFrame:
    """Predicted monthly salary (yuan) of every posting whose salary was not parsed.

    Trained on the postings with a parsed salary range; predicted for those
    whose status is ``default`` (missing or unknown unit) or ``malformed``.
    """
    return predict_salary(fit_salary_model(postings), postings.where(F.col("salary_status") != "ok"))
