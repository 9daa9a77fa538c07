"""Group moments, Welch t statistics and their significance.

t = (mean_a - mean_b) / sqrt(var_a / n_a + var_b / n_b) with sample
variances; ``n`` counts non-NULL values.  Degrees of freedom are the
conservative min(n_a, n_b) - 1.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.catalogue import century_of, decade_of
from reelmart.functions.stats import TAILS, p_value, sample_variance, welch_t
from reelmart.operators.moments import group_moments, two_sample_t
from reelmart.plans.warehouse import Warehouse


def rating_moments_by_type(wh: Warehouse) -> DataFrame:
    """Per title type of rated titles: n, mean and sample variance of ratings."""
    rated = wh.fact_title_ratings.select("title_key", "average_rating") \
        .join(wh.dim_title.select("title_key", "title_type"), "title_key")
    return group_moments(rated, "title_type", F.col("average_rating"))


@dataclass(frozen=True)
class TTest:
    """A two-group comparison: which rows, which value, which two groups."""

    name: str
    columns: tuple[str, str, str]
    source: str  # 'rated' (rating facts with their titles) or 'titles'
    value: Column
    group_a: Column
    group_b: Column
    only: Column


def _tests() -> list[TTest]:
    movie = F.col("title_type") == "movie"
    century = century_of(F.col("start_year"))
    decade = decade_of(F.col("start_year"))
    lifespan = F.col("end_year") - F.col("start_year")
    series = ((F.col("title_type") == "tvSeries") & F.col("start_year").isNotNull()
              & F.col("end_year").isNotNull() & (F.col("end_year") >= F.col("start_year")))
    return [
        TTest("adult_rating", ("t_statistic_adult_vs_non_adult_rating", "n_non_adult", "n_adult"),
              "rated", F.col("average_rating"), ~F.col("is_adult"), F.col("is_adult"), movie),
        TTest("century_rating", ("t_statistic_century_rating_comparison", "n_19th", "n_20th"),
              "rated", F.col("average_rating"), century == 1800, century == 1900, movie),
        TTest("genre_votes", ("t_statistic_action_vs_comedy_votes", "n_action", "n_comedy"),
              "rated", F.col("num_votes"), F.col("genre_1") == "Action",
              F.col("genre_1") == "Comedy", movie),
        TTest("series_lifespan", ("t_statistic_tv_series_lifespan", "n_1990s", "n_2010s"),
              "titles", lifespan, decade == 1990, decade == 2010, series),
        TTest("franchise_votes",
              ("t_statistic_franchise_vs_standalone_votes", "n_franchise", "n_standalone"),
              "rated", F.col("num_votes"), F.col("parent_tconst").isNotNull(),
              F.col("parent_tconst").isNull(), F.lit(True)),
    ]


TEST_NAMES = ["adult_rating", "century_rating", "genre_votes", "series_lifespan",
              "franchise_votes"]


def _rated_titles(wh: Warehouse) -> DataFrame:
    # start_year equals the fact's date_key, whose century is that of dim_date.
    return wh.fact_title_ratings.select("title_key", "average_rating", "num_votes").join(
        wh.dim_title.select("title_key", "title_type", "is_adult", "start_year", "genre_1",
                            "parent_tconst"), "title_key")


def _source(wh: Warehouse, test: TTest) -> DataFrame:
    if test.source == "titles":
        return wh.dim_title.select("title_type", "start_year", "end_year")
    return _rated_titles(wh)


def t_test(wh: Warehouse, name: str) -> DataFrame:
    """One test's row under its own column names: t statistic, n_a, n_b."""
    test = next(t for t in _tests() if t.name == name)
    rows = _source(wh, test).filter(test.only)
    t_col, a_col, b_col = test.columns
    return two_sample_t(rows, test.value, test.group_a, test.group_b).select(
        F.col("t").alias(t_col), F.col("n_a").alias(a_col), F.col("n_b").alias(b_col))


def ttest_adult_rating(wh: Warehouse) -> DataFrame:
    """Movie ratings, non-adult against adult titles."""
    return t_test(wh, "adult_rating")


def ttest_century_rating(wh: Warehouse) -> DataFrame:
    """Movie ratings, start years 1800-1899 against 1900-1999."""
    return t_test(wh, "century_rating")


def ttest_genre_votes(wh: Warehouse) -> DataFrame:
    """Movie votes, first genre Action against Comedy."""
    return t_test(wh, "genre_votes")


def ttest_series_lifespan(wh: Warehouse) -> DataFrame:
    """Run length of TV series begun in the 1990s against the 2010s."""
    return t_test(wh, "series_lifespan")


def ttest_franchise_votes(wh: Warehouse) -> DataFrame:
    """Votes of titles with a parent series against titles without one."""
    return t_test(wh, "franchise_votes")


def all_t_tests(wh: Warehouse) -> DataFrame:
    """test, t_statistic, n_a, n_b for the five tests that return a row.

    The four tests over rating facts share one join and one aggregation
    pass; the lifespan test reads the title dimension alone.
    """
    parts = []
    for source in ("rated", "titles"):
        tests = [t for t in _tests() if t.source == source]
        rows = _source(wh, tests[0])
        aggs = []
        for t in tests:
            for tag, cond in (("a", t.group_a), ("b", t.group_b)):
                x = F.when(t.only & cond, t.value.cast("double"))
                aggs += [F.count(x).alias(f"{t.name}_n_{tag}"), F.avg(x).alias(f"{t.name}_m_{tag}"),
                         sample_variance(x).alias(f"{t.name}_v_{tag}")]
        moments = rows.agg(*aggs)
        structs = []
        for t in tests:
            m = {k: F.col(f"{t.name}_{k}") for k in ("n_a", "m_a", "v_a", "n_b", "m_b", "v_b")}
            tval = welch_t(m["m_a"], m["v_a"], m["n_a"], m["m_b"], m["v_b"], m["n_b"])
            structs.append(F.struct(F.lit(t.name).alias("test"), tval.alias("t_statistic"),
                                    m["n_a"].alias("n_a"), m["n_b"].alias("n_b")))
        parts.append(moments.select(F.explode(F.array(*structs)).alias("r")).select("r.*"))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.filter((F.col("n_a") > 0) & (F.col("n_b") > 0))


def _significance(tests: DataFrame, alpha: float, tail: Column | str) -> DataFrame:
    df = (F.least(F.col("n_a"), F.col("n_b")) - 1).cast("bigint")
    t = F.col("t_statistic")
    if isinstance(tail, str):
        p = p_value(t, df, tail)
    else:
        p = F.when(tail == "left", p_value(t, df, "left")) \
             .when(tail == "right", p_value(t, df, "right")) \
             .otherwise(p_value(t, df, "two-tailed"))
    return tests.withColumn("df", df).withColumn("p_value", p) \
        .withColumn("significant", F.col("p_value") < alpha)


def significance_report(wh: Warehouse, alpha: float = 0.05, tail: str = "two-tailed") -> DataFrame:
    """Degrees of freedom, p-value and verdict of each of the five t-tests."""
    if tail not in TAILS:
        raise ValueError(f"tail must be one of {TAILS}, not {tail!r}")
    return _significance(all_t_tests(wh), alpha, tail).select(
        "test", "t_statistic", "n_a", "n_b", "df", "p_value", "significant")


def significance_all_tails(wh: Warehouse, alpha: float = 0.05) -> DataFrame:
    """The significance report for the two-tailed, left and right tails at once."""
    tests = all_t_tests(wh).withColumn("tail", F.explode(F.array(*[F.lit(t) for t in TAILS])))
    return _significance(tests, alpha, F.col("tail")).select(
        "test", "tail", "t_statistic", "n_a", "n_b", "df", "p_value", "significant")
