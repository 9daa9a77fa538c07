"""Welch's t statistic and Student's t distribution as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAILS = ("two-tailed", "left", "right")


def welch_t(mean_a: Column, var_a: Column, n_a: Column,
            mean_b: Column, var_b: Column, n_b: Column) -> Column:
    """(mean_a - mean_b) / sqrt(var_a/n_a + var_b/n_b).

    NULL when a variance is NULL (a group of one) or both are zero.
    """
    se = F.sqrt(F.try_divide(var_a, n_a.cast("double")) + F.try_divide(var_b, n_b.cast("double")))
    return F.try_divide(mean_a - mean_b, F.when(se > 0, se))


def sample_variance(x: Column) -> Column:
    """Sample variance, exactly 0 for equal values; merged partial variances are not."""
    constant = (F.count(x) > 1) & (F.min(x) == F.max(x))
    return F.when(constant, F.lit(0.0)).otherwise(F.var_samp(x))


def _regularized_beta(x: Column, a: Column, b: Column) -> Column:
    # The regularised incomplete beta function, from the JVM's commons-math3.
    return F.call_function("try_reflect", F.lit("org.apache.commons.math3.special.Beta"),
                           F.lit("regularizedBeta"), x.cast("double"), a.cast("double"),
                           b.cast("double")).cast("double")


def _tail_beyond(t: Column, df: Column) -> Column:
    # P(T > |t|) = I_x(df/2, 1/2) / 2 with x = df / (df + t^2).
    dfd = df.cast("double")
    return _regularized_beta(dfd / (dfd + t * t), dfd / 2, F.lit(0.5)) / 2


def student_t_cdf(t: Column, df: Column) -> Column:
    """F(t) of Student's t distribution with df degrees of freedom.

    NULL when t is NULL or df < 1.
    """
    half = _tail_beyond(t, df)
    return F.when(t.isNotNull() & (df >= 1), F.when(t > 0, 1 - half).otherwise(half))


def p_value(t: Column, df: Column, tail: str = "two-tailed") -> Column:
    """p-value of t for a 'two-tailed', 'left' or 'right' test.

    Each tail is computed from the incomplete beta directly, so small
    p-values keep their precision.  NULL when t is NULL or df < 1.
    """
    if tail not in TAILS:
        raise ValueError(f"tail must be one of {TAILS}, not {tail!r}")
    half = _tail_beyond(t, df)
    if tail == "two-tailed":
        value = 2 * half
    elif tail == "left":
        value = F.when(t > 0, 1 - half).otherwise(half)
    else:
        value = F.when(t > 0, half).otherwise(1 - half)
    return F.when(t.isNotNull() & (df >= 1), value)
