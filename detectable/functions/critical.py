"""Two-sided Student t critical values by a step table of degrees of freedom.

The table holds upper-tail quantiles of Student's t for tail probabilities
0.025, 0.05 and 0.1 (two-sided alpha 0.05, 0.1 and 0.2) at 19 degrees of
freedom. A bucket analysis with ``n`` buckets uses the largest tabulated
degrees of freedom not above ``n - 1``, without interpolation: 50 buckets use
40 degrees of freedom. The step errs on the conservative (larger) side.
Any other alpha, or fewer than 2 buckets, gives NULL.

The lookup is a literal map inside the expression, so every row may carry
its own alpha and bucket count and no join or Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Student t upper-tail quantiles: (tail probability, degrees of freedom, t value).
T_TABLE = (
    (0.025, 1, 12.706204736432102),
    (0.025, 2, 4.302652729696144),
    (0.025, 3, 3.182446305284264),
    (0.025, 4, 2.7764451051977996),
    (0.025, 5, 2.570581835636315),
    (0.025, 6, 2.4469118511449692),
    (0.025, 7, 2.3646242515927844),
    (0.025, 8, 2.3060041352041662),
    (0.025, 9, 2.2621571628540997),
    (0.025, 10, 2.2281388519649385),
    (0.025, 15, 2.131449545559323),
    (0.025, 20, 2.085963447265837),
    (0.025, 25, 2.0595385527532946),
    (0.025, 30, 2.042272456301238),
    (0.025, 40, 2.0210753903062737),
    (0.025, 50, 2.008559112100761),
    (0.025, 60, 2.0002978220142604),
    (0.025, 100, 1.983971518449634),
    (0.025, 1000, 1.9623390808264078),
    (0.05, 1, 6.313751514800938),
    (0.05, 2, 2.919985580355518),
    (0.05, 3, 2.3533634348018273),
    (0.05, 4, 2.13184678632665),
    (0.05, 5, 2.0150483733330233),
    (0.05, 6, 1.9431802805153024),
    (0.05, 7, 1.8945786050613054),
    (0.05, 8, 1.8595480375228428),
    (0.05, 9, 1.8331129326536337),
    (0.05, 10, 1.8124611228107341),
    (0.05, 15, 1.7530503556925552),
    (0.05, 20, 1.7247182429207863),
    (0.05, 25, 1.7081407612518988),
    (0.05, 30, 1.6972608865939578),
    (0.05, 40, 1.6838510133356528),
    (0.05, 50, 1.6759050251630976),
    (0.05, 60, 1.6706488649046367),
    (0.05, 100, 1.6602343260657506),
    (0.05, 1000, 1.6463788172854645),
    (0.1, 1, 3.077683537207806),
    (0.1, 2, 1.8856180831641502),
    (0.1, 3, 1.6377443536962093),
    (0.1, 4, 1.5332062740589427),
    (0.1, 5, 1.4758840488558214),
    (0.1, 6, 1.4397557472577691),
    (0.1, 7, 1.4149239276488585),
    (0.1, 8, 1.3968153097434188),
    (0.1, 9, 1.3830287383964925),
    (0.1, 10, 1.3721836411102861),
    (0.1, 15, 1.3406056078504547),
    (0.1, 20, 1.3253407069850462),
    (0.1, 25, 1.3163450726738701),
    (0.1, 30, 1.3104150253913958),
    (0.1, 40, 1.3030770526071949),
    (0.1, 50, 1.2987136941948099),
    (0.1, 60, 1.295821093498131),
    (0.1, 100, 1.2900747613398766),
    (0.1, 1000, 1.2823987214609245),
)

# Two-sided significance levels the table supports.
SUPPORTED_ALPHAS = (0.05, 0.1, 0.2)
# Degrees of freedom present in the table, ascending.
TABULATED_DOF = tuple(sorted({dof for _, dof, _ in T_TABLE}))


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def step_dof(n_buckets) -> Column:
    """Largest tabulated degrees of freedom not above ``n_buckets - 1``; NULL below 1."""
    limit = _as_column(n_buckets).cast("int") - 1
    return F.array_max(F.filter(F.array(*[F.lit(d) for d in TABULATED_DOF]), lambda d: d <= limit))


def _t_map() -> Column:
    pairs = []
    for tail, dof, value in T_TABLE:
        pairs.append(F.struct(F.lit(round(2 * tail, 10)).alias("alpha"), F.lit(dof).alias("dof")))
        pairs.append(F.lit(value))
    return F.create_map(*pairs)


def t_critical(alpha, n_buckets) -> Column:
    """Two-sided t value for ``alpha`` at ``n_buckets`` buckets; NULL when unsupported."""
    key = F.struct(_as_column(alpha).cast("double").alias("alpha"), step_dof(n_buckets).alias("dof"))
    return F.try_element_at(_t_map(), key)


def is_supported_alpha(alpha) -> Column:
    return _as_column(alpha).cast("double").isin(*SUPPORTED_ALPHAS)


def check_alpha(alpha: float) -> None:
    """Reject an alpha the table cannot serve before any job is planned."""
    if float(alpha) not in SUPPORTED_ALPHAS:
        raise ValueError(f"alpha must be one of {SUPPORTED_ALPHAS}, got {alpha!r}")


def check_buckets(n_buckets: int, n_iter: int = 1) -> None:
    if int(n_buckets) < 2:
        raise ValueError(f"n_buckets must be at least 2, got {n_buckets!r}")
    if int(n_iter) < 1:
        raise ValueError(f"n_iter must be at least 1, got {n_iter!r}")
