"""Jobs that compare the lake with a copy, or hand a copy of it to others."""

from __future__ import annotations

import hmac

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.keys import email_key
from strata.operators import mirror as mi
from strata.plans import common as c
from strata.sources.inputs import read_input
from strata.sources.tables import read_table, write_table

SHARED_COLUMNS = ["dt_update", "user_token", "idade", "grupo_idade", "profissao", "sexo"]


def landing_mirror_reconciliation(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Compare every landing file with its object in the bucket's mirror.

    Returns a row per file; records that only one side of a ``different`` file holds are
    written to the table ``differences/mirror`` of the lake.
    """
    c.start(spark)
    root = c.lake_root(spark, lake, "mirror")
    mirror = read_input(spark, tables_dir, "mirror_objects")
    records = mi.zone_records(c.landing(spark, tables_dir), mirror)
    path = c.layer_path(root, "reconciliation", "mirror")
    write_table(mi.reconcile(records, mirror), path)
    files = read_table(spark, path)
    write_table(mi.one_sided_records(records, files), c.layer_path(root, "differences", "mirror"))
    return files


def token(key: Column, secret: str) -> Column:
    """A keyed digest (HMAC-SHA-256, 128 bits as hex) of text; NULL stays NULL.

    The secret travels with the task's code.  As an argument of a SQL function it would
    be part of the query plan, which explain output and event logs show.
    """

    @F.arrow_udf("string")
    def digest(keys: pa.Array) -> pa.Array:
        coded = keys.dictionary_encode()
        tokens = [hmac.digest(secret.encode(), k.as_py().encode(), "sha256").hex()[:32] for k in coded.dictionary]
        return pc.take(pa.array(tokens, pa.string()), coded.indices)

    return digest(key)


def silver_pseudonymized(
    spark: SparkSession, tables_dir: str, secret: str, as_of=None, lake: str | None = None
) -> DataFrame:
    """Write silver for analysts: no direct identifiers, and a token for each e-mail.

    One secret gives one person the same token in every load; another secret gives other
    tokens.  Records without an e-mail have none.
    """
    if not secret:
        raise ValueError("tokens without a secret could be computed by anyone")
    c.start(spark)
    root = c.lake_root(spark, lake, "shared")
    silver = c.silver(spark, tables_dir, as_of).withColumn("user_token", token(email_key("email"), secret))
    path = c.layer_path(root, "silver_pseudonymized")
    write_table(silver.select(*SHARED_COLUMNS), path)
    return read_table(spark, path)


# --- DuckDB SQL stating what the reconciliation returns ------------------
# Bodies are read with the JSON functions; a truncated body is not valid JSON.
_FIELDS = ["nome", "sexo", "endereco", "telefone", "email", "foto", "nascimento", "profissao", "dt_update"]
LANDING_MIRROR_RECONCILIATION_SQL = f"""
WITH folder AS (SELECT DISTINCT source_file, {", ".join(_FIELDS)} FROM user_landing),
     objects AS (SELECT source_file, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN body END AS body
                   FROM mirror_objects),
     elements AS (SELECT source_file, unnest(CAST(body AS JSON[])) AS e FROM objects WHERE body IS NOT NULL),
     mirror AS (SELECT DISTINCT source_file, {", ".join(f"e->>'{f}' AS {f}" for f in _FIELDS)}
                  FROM elements WHERE json_type(e) = 'OBJECT'),
     a AS (SELECT source_file, count(*) AS n FROM folder GROUP BY ALL),
     b AS (SELECT source_file, count(*) AS n FROM mirror GROUP BY ALL),
     m AS (SELECT source_file, count(*) AS n FROM (SELECT * FROM folder INTERSECT SELECT * FROM mirror) GROUP BY ALL),
     files AS (SELECT source_file FROM user_landing UNION SELECT source_file FROM mirror_objects),
     counted AS (SELECT source_file, coalesce(a.n, 0) AS folder_records, coalesce(b.n, 0) AS mirror_records,
                        coalesce(m.n, 0) AS matching
                   FROM files LEFT JOIN a USING (source_file) LEFT JOIN b USING (source_file) LEFT JOIN m USING (source_file))
SELECT counted.*,
       CASE WHEN objects.source_file IS NULL THEN 'not_mirrored'
            WHEN folder_records = 0 THEN 'not_in_folder'
            WHEN objects.body IS NULL THEN 'unreadable'
            WHEN matching = folder_records AND matching = mirror_records THEN 'equal'
            ELSE 'different' END AS state
  FROM counted LEFT JOIN objects USING (source_file)"""
