"""Jobs on the current user table: merge, change counts, demographics,
profile history and identity clusters.

The lake's user table is kept as numbered versions (``merge=<n>``
folders).  A merge reads the latest version and writes the next one, so
it never overwrites the folder it reads, a stop leaves the previous
version intact, and readers always see a complete table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import identity
from strata.operators import users as us
from strata.plans import common as c
from strata.schemas import USERS, USERS_COLUMNS
from strata.sources.inputs import users_current
from strata.sources.tables import path_exists, read_table, write_table

MERGE_DIR = "merge="


def table_versions(spark: SparkSession, base: str) -> list[int]:
    """Merge numbers present under a user-table folder, ascending."""
    if not path_exists(spark, base):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(MERGE_DIR) and path_exists(
            spark, f"{base}/{name}/_SUCCESS"
        ):
            found.append(int(name[len(MERGE_DIR):]))
    return sorted(found)


def read_users(spark: SparkSession, base: str) -> DataFrame:
    """The latest complete version of a user table."""
    versions = table_versions(spark, base)
    if not versions:
        raise ValueError(f"no user table at {base}")
    return read_table(spark, f"{base}/{MERGE_DIR}{versions[-1]}", USERS)


def merge_into(
    spark: SparkSession, base: str, landing: DataFrame, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Merge ``landing`` into the user table at ``base``; return the result.

    The merge id is one more than the largest id already stored.  A rerun
    with the same input finds nothing later than what is stored, so every
    row keeps its values, load time and merge id.
    """
    versions = table_versions(spark, base)
    current = read_table(spark, f"{base}/{MERGE_DIR}{versions[-1]}", USERS)
    # One scalar: the largest merge id stored so far.
    next_id = current.agg(F.coalesce(F.max("merge_id"), F.lit(0)).alias("_m")).first()["_m"] + 1
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    merged = us.merge_users(current, landing, int(next_id), loaded_at)
    target = f"{base}/{MERGE_DIR}{versions[-1] + 1}"
    write_table(merged, target)
    return read_table(spark, target, USERS)


def upsert_winners(
    spark: SparkSession,
    base: str,
    winners: DataFrame,
    start_version: int = 0,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Write the next version of a user table for keys whose overall
    winning record changed.

    ``winners`` holds, per touched key, the winner over every record seen
    so far (``key, w``).  Each touched key is merged from its row in version
    ``start_version`` (the table as a stream found it), so ties between
    records that arrive in different batches are broken as in one batch
    merge; untouched keys keep their current rows.
    """
    versions = table_versions(spark, base)
    current = read_table(spark, f"{base}/{MERGE_DIR}{versions[-1]}", USERS)
    start = read_table(spark, f"{base}/{MERGE_DIR}{start_version}", USERS)
    touched = winners.select(F.col("key").alias("_touched"))
    kept = current.join(touched, F.col("email") == F.col("_touched"), "left_anti")
    origin = start.join(touched, F.col("email") == F.col("_touched"), "left_semi")
    # One scalar: the largest merge id stored so far.
    next_id = current.agg(F.coalesce(F.max("merge_id"), F.lit(0)).alias("_m")).first()["_m"] + 1
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    merged = us.merge_winners(origin, winners, int(next_id), loaded_at)
    target = f"{base}/{MERGE_DIR}{versions[-1] + 1}"
    write_table(kept.unionByName(merged), target)
    return read_table(spark, target, USERS)


def start_table(spark: SparkSession, base: str, current: DataFrame) -> None:
    """Seed a lake user table with an existing table as version 0."""
    if not table_versions(spark, base):
        write_table(current.select(*USERS_COLUMNS), f"{base}/{MERGE_DIR}0")


def users_upsert(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Merge every e-mail's latest landing record into the current user table."""
    c.start(spark)
    base = c.layer_path(c.lake_root(spark, lake, "users"), "users", "current")
    start_table(spark, base, users_current(spark, tables_dir))
    return merge_into(spark, base, c.landing(spark, tables_dir))


def merge_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per version of a user table after the first: its rows, keys inserted,
    keys updated (rows rewritten with that version's merge id) and keys
    unchanged, and the merge id it wrote.

    Versions are read at once through the ``merge=<n>`` folders; each is
    compared with the one before on the e-mail, which is unique on both
    sides of the join.
    """
    versions = table_versions(spark, base)
    paths = [f"{base}/{MERGE_DIR}{v}" for v in versions]
    every = spark.read.option("basePath", base).parquet(*paths).select(
        F.col("merge").cast("int").alias("merge"), "email", "merge_id"
    )
    prev = every.select(
        (F.col("merge") + 1).alias("merge"), "email", F.col("merge_id").alias("_prev_id")
    )
    pairs = every.join(prev, ["merge", "email"], "left").where(F.col("merge") > versions[0])
    # One row per version: bounded by the number of merges.
    top = every.groupBy("merge").agg(F.max("merge_id").alias("_new_id"))
    audited = pairs.join(F.broadcast(top), "merge")
    existed = F.col("_prev_id").isNotNull()
    rewritten = F.col("merge_id").eqNullSafe(F.col("_new_id")) & ~F.col("_prev_id").eqNullSafe(
        F.col("merge_id")
    )

    def rows_where(cond):
        return F.count(F.when(cond, F.lit(1)))

    return audited.groupBy("merge").agg(
        # NULL for a merge that wrote nothing.
        F.max(F.when(~existed | rewritten, F.col("merge_id"))).alias("merge_id"),
        F.count(F.lit(1)).alias("rows"),
        rows_where(~existed).alias("inserted"),
        rows_where(existed & rewritten).alias("updated"),
        rows_where(existed & ~rewritten).alias("unchanged"),
    )


def user_merge_audit(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Merge landing into the user table, then audit every merge version."""
    c.start(spark)
    base = c.layer_path(c.lake_root(spark, lake, "users"), "users", "current")
    start_table(spark, base, users_current(spark, tables_dir))
    merge_into(spark, base, c.landing(spark, tables_dir))
    return merge_audit(spark, base)


def upsert_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys one merge would insert, update and leave alone; rows it skips."""
    c.start(spark)
    return us.change_counts(users_current(spark, tables_dir), c.landing(spark, tables_dir))


def current_user_demographics(
    spark: SparkSession, tables_dir: str, as_of=None, lake: str | None = None
) -> DataFrame:
    """People per age group and sex in the merged user table."""
    merged = users_upsert(spark, tables_dir, lake)
    return us.demographics(merged, c.run_date(as_of))


def user_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each e-mail's profile versions as validity intervals."""
    c.start(spark)
    return us.change_history(c.landing(spark, tables_dir))


def user_identity_clusters(spark: SparkSession, tables_dir: str, max_links: int = 50) -> DataFrame:
    """E-mails grouped into people through shared phone numbers."""
    c.start(spark)
    return identity.identity_clusters(c.landing(spark, tables_dir), max_links)


# --- DuckDB SQL stating each job's result -------------------------------
_WINNERS_CTE = f"""
k AS (SELECT {c.email_key_sql('email')} AS key, {c.time_sql('dt_update')} AS dt_update, source_file,
             record_pos, nome, sexo, endereco, telefone, {c.birth_sql('nascimento')} AS dt_nascimento,
             profissao
        FROM user_landing),
w AS (SELECT key, arg_max(k, (dt_update, source_file, record_pos)) AS r
        FROM k WHERE key IS NOT NULL AND dt_update IS NOT NULL GROUP BY key),
plan AS (SELECT u.email AS c_email, u.dt_update AS c_dt_update, w.key, w.r,
                CASE WHEN u.email IS NULL THEN 'insert' WHEN w.key IS NULL THEN 'keep'
                     WHEN w.r.dt_update > u.dt_update THEN 'update' ELSE 'keep' END AS action
           FROM users_current u FULL OUTER JOIN w ON u.email = w.key)"""

UPSERT_CHANGE_COUNTS_SQL = f"""WITH {_WINNERS_CTE}
SELECT CAST(count(*) FILTER (WHERE action = 'insert') AS BIGINT) AS inserted,
       CAST(count(*) FILTER (WHERE action = 'update') AS BIGINT) AS updated,
       CAST(count(*) FILTER (WHERE c_email IS NOT NULL AND action = 'keep') AS BIGINT) AS unchanged,
       (SELECT CAST(count(*) AS BIGINT) FROM k WHERE key IS NULL OR dt_update IS NULL) AS skipped_rows
  FROM plan"""

MERGED_USERS_SQL = f"""WITH {_WINNERS_CTE}
SELECT coalesce(p.c_email, p.key) AS email,
       CASE WHEN p.action = 'keep' THEN u.nome ELSE p.r.nome END AS nome,
       CASE WHEN p.action = 'keep' THEN u.sexo ELSE p.r.sexo END AS sexo,
       CASE WHEN p.action = 'keep' THEN u.endereco ELSE p.r.endereco END AS endereco,
       CASE WHEN p.action = 'keep' THEN u.telefone ELSE p.r.telefone END AS telefone,
       CASE WHEN p.action = 'keep' THEN u.dt_nascimento ELSE p.r.dt_nascimento END AS dt_nascimento,
       CASE WHEN p.action = 'keep' THEN u.profissao ELSE p.r.profissao END AS profissao,
       CASE WHEN p.action = 'keep' THEN u.dt_update ELSE p.r.dt_update END AS dt_update
  FROM plan p LEFT JOIN users_current u ON u.email = p.c_email"""

CURRENT_USER_DEMOGRAPHICS_SQL = f"""
WITH m AS ({MERGED_USERS_SQL}),
     a AS (SELECT sexo, {c.age_sql('dt_nascimento', c.SQL_RUN_DATE)} AS idade FROM m)
SELECT {c.group_sql('idade')} AS grupo_idade, sexo, CAST(count(*) AS BIGINT) AS people,
       {c.mean_sql()} AS idade_media
  FROM a GROUP BY ALL"""

USER_CHANGE_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT {c.email_key_sql('email')} AS email, {c.time_sql('dt_update')} AS ts,
                  source_file, record_pos, nome, sexo, endereco, telefone, nascimento, profissao
             FROM user_landing),
     o AS (SELECT *, lag(struct_pack(nome, sexo, endereco, telefone, nascimento, profissao))
                       OVER (PARTITION BY email ORDER BY ts, source_file, record_pos) AS prev,
                     row_number() OVER (PARTITION BY email ORDER BY ts, source_file, record_pos) AS rn
             FROM r WHERE email IS NOT NULL AND ts IS NOT NULL),
     v AS (SELECT * FROM o
            WHERE rn = 1
               OR prev.nome IS DISTINCT FROM nome OR prev.sexo IS DISTINCT FROM sexo
               OR prev.endereco IS DISTINCT FROM endereco OR prev.telefone IS DISTINCT FROM telefone
               OR prev.nascimento IS DISTINCT FROM nascimento OR prev.profissao IS DISTINCT FROM profissao)
SELECT email, ts AS valid_from,
       lead(ts) OVER (PARTITION BY email ORDER BY ts, source_file, record_pos) AS valid_to,
       nome, sexo, endereco, telefone, nascimento, profissao,
       lead(ts) OVER (PARTITION BY email ORDER BY ts, source_file, record_pos) IS NULL AS is_current
  FROM v"""
