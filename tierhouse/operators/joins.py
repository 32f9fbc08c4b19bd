"""Left outer equi-joins that stay balanced when a key is hot.

A build side is broadcast only behind a size check: its rows and bytes, or Spark's own estimate and run-time size.  Where the probe side may
hold hot keys, the keys carrying a large share of the rows (and NULL keys,
which never match) are salted across several tasks while the build side's
rows for those keys are copied to each salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest build side broadcast to every task: rows, and bytes in all.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 << 20
# A probe key holding at least this share of sampled rows is salted.
HOT_SHARE = 0.01
# Tasks a hot key is spread over.
SALTS = 32
# Share of probe rows sampled to find hot keys (only for choosing salts; no
# row is dropped from the join).
SAMPLE_FRACTION = 0.02
# A key must also occur this often in the sample: in a small sample a single
# occurrence can exceed HOT_SHARE without the key being hot.
MIN_SAMPLED = 20


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                   max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and they hold at most
    ``max_bytes``: a row takes 16 bytes and 8 for each column, and texts take
    their length besides.  Each task sends only its two totals."""
    texts = [F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)) for f in df.schema.fields
             if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    size = sum(texts, F.lit(16 + 8 * len(df.columns)).cast("long"))
    rows, held = df.agg(F.count(F.lit(1)), F.sum(size)).first()
    return rows <= max_rows and (held or 0) <= max_bytes


def pin(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a reliable checkpoint (in the session's
    checkpoint folder): later uses read the stored rows, and its size can be
    checked cheaply."""
    from tierhouse.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE,
             fraction: float = SAMPLE_FRACTION, seed: int = 17) -> list:
    """Values of ``key`` holding at least ``share`` of a sample of the rows
    (and at least ``MIN_SAMPLED`` sampled rows).  At most ``1 / share``
    values can qualify, so the list is bounded.  One pass over ``df`` gives
    the values' counts and, under NULL, their total."""
    sample = df.select(F.col(key).alias("k")).where(F.col("k").isNotNull()).sample(
        withReplacement=False, fraction=fraction, seed=seed)
    rows = sample.rollup("k").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n")).limit(
        int(1 / share) + 2).collect()
    least = max(MIN_SAMPLED, share * max((r["n"] for r in rows), default=0))
    return [r["k"] for r in rows if r["k"] is not None and r["n"] >= least]


def has_hot_group(df: DataFrame, key: str) -> bool:
    """Whether one value of ``key``, NULL included, holds a large share of a
    sample of the rows."""
    return bool(hot_keys(df.select(F.struct(key).alias("group")), "group"))


def left_join(probe: DataFrame, build: DataFrame, probe_key: str, build_key: str,
              broadcast_max_rows: int | None = None) -> DataFrame:
    """``probe LEFT JOIN build ON probe_key = build_key``: every probe row
    kept, paired with every matching build row (NULL never matches).

    With ``broadcast_max_rows`` the build side is broadcast once its size is
    known to fit (:func:`fits_broadcast`; use it where the build side is
    cheap to read: a small source table or a pinned frame).  Otherwise
    Spark chooses from its size estimates, and adaptive execution re-plans
    with the real sizes: a small build side is broadcast at run time, and
    skewed shuffle partitions are split.

    Column names of the two sides must not collide."""
    cond = F.col(probe_key) == F.col(build_key)
    if broadcast_max_rows is not None and fits_broadcast(build, broadcast_max_rows):
        return probe.join(F.broadcast(build), cond, "left")
    return probe.join(build, cond, "left")


def add_row_salt(df: DataFrame, salts: int = SALTS, name: str = "_row_salt") -> DataFrame:
    """A salt per row: its position in its input partition modulo ``salts``.
    Take it right after a file scan, before any shuffle, where partitions
    and their order are fixed, so a retried task computes the same salts."""
    return df.withColumn(name, F.pmod(F.monotonically_increasing_id(), F.lit(salts)).cast("int"))


def skew_aware_left_join(probe: DataFrame, build: DataFrame, probe_key: str, build_key: str,
                         hot: list | None = None, salt_col: str | None = None,
                         broadcast_max_rows: int = BROADCAST_MAX_ROWS, salts: int = SALTS) -> DataFrame:
    """Left join that broadcasts the build side when it is known to fit (no
    shuffle, so no skew), and otherwise joins by a shuffle with hot keys of
    either side salted."""
    if fits_broadcast(build, broadcast_max_rows):
        out = probe.join(F.broadcast(build), F.col(probe_key) == F.col(build_key), "left")
        return out
    return salted_left_join(probe, build, probe_key, build_key, salts=salts, hot=hot, salt_col=salt_col)


def add_hash_salt(df: DataFrame, columns: list[str], salts: int = SALTS, name: str = "_row_salt") -> DataFrame:
    """A salt from the row's content (a hash of ``columns``): stable however
    the rows were shuffled before.  Use it where ``columns`` tell rows apart,
    e.g. a table with one row per id."""
    return df.withColumn(name, F.pmod(F.xxhash64(*columns), F.lit(salts)).cast("int"))


def salted_left_join(probe: DataFrame, build: DataFrame, probe_key: str, build_key: str,
                     salts: int = SALTS, hot: list | None = None,
                     salt_col: str | None = None, hot_build: list | None = None,
                     build_salt: str = "position", tasks: int | None = None) -> DataFrame:
    """``probe LEFT JOIN build`` that stays balanced when keys are hot on
    either side.

    * A key hot on the probe side (many sales lines of one product), and the
      NULL probe key (which never matches), is spread over ``salts`` tasks by
      each probe row's salt; the build rows of such keys are copied to every
      salt.
    * A key hot on the build side (many ERP rows for one customer) is spread
      the other way: build rows take their position salt and the probe rows
      of that key are copied to every salt.  A copy that finds no build row
      in its salt is dropped afterwards: the key exists on the build side, so
      the original probe row has its matches in other salts.

    ``hot`` (probe side) and ``hot_build`` default to samples of each side;
    ``salt_col`` names a probe salt column from :func:`add_row_salt`
    (default: taken here).  ``build_salt`` is ``"position"`` (a build row's
    place in its scan partition) or ``"content"`` (a hash of the row, for
    joins inside a stream, where positions are not available).  If the build side turns out small, adaptive
    execution still broadcasts it; the salt is then one more equality.

    ``tasks`` deals the probe rows to at least so many tasks, which adaptive
    execution doesn't merge: for callers that hold many rows after the join."""
    if hot is None:
        hot = hot_keys(probe, probe_key)
    if hot_build is None:
        hot_build = hot_keys(build, build_key)
    hot_build = [k for k in hot_build if k is not None]
    hot_probe_only = [k for k in hot if k not in set(hot_build)]
    own_salt = salt_col is None
    if own_salt:
        probe = add_row_salt(probe, salts, "_row_salt_j")
        salt_col = "_row_salt_j"
    every_salt = F.sequence(F.lit(0), F.lit(salts - 1))

    p_key = F.col(probe_key)
    p_spread = p_key.isNull() | (p_key.isin(hot_probe_only) if hot_probe_only else F.lit(False))
    p_copied = p_key.isin(hot_build) if hot_build else F.lit(False)
    salted_probe = probe.withColumn("_salt", F.explode(
        F.when(p_copied, every_salt)
        .when(p_spread, F.array(F.col(salt_col)))
        .otherwise(F.array(F.lit(0)))))

    if tasks:
        salted_probe = salted_probe.repartition(tasks, p_key, F.col("_salt"))

    b_key = F.col(build_key)
    b_copied = b_key.isin(hot_probe_only) if hot_probe_only else F.lit(False)
    b_spread = b_key.isin(hot_build) if hot_build else F.lit(False)
    salted_build = build.withColumn("_bsalt", F.explode(
        F.when(b_copied, every_salt)
        .when(b_spread, F.array(F.pmod(
            F.xxhash64(*[F.col(c) for c in build.columns]) if build_salt == "content"
            else F.monotonically_increasing_id(), F.lit(salts)).cast("int")))
        .otherwise(F.array(F.lit(0)))))

    cond = (p_key == b_key) & (F.col("_salt") == F.col("_bsalt"))
    out = salted_probe.join(salted_build, cond, "left")
    if hot_build:
        copied_unmatched = F.coalesce(p_key.isin(hot_build), F.lit(False)) & F.col("_bsalt").isNull()
        out = out.where(~copied_unmatched)
    out = out.drop("_salt", "_bsalt")
    return out.drop(salt_col) if own_salt else out
