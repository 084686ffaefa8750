"""Column names and schemas of every layer.

Field names are Portuguese and are part of every table's interface: ``nome`` name,
``sexo`` sex, ``endereco`` address, ``telefone`` phone, ``email``,
``foto`` photo URL, ``nascimento`` birth date, ``profissao`` occupation,
``dt_update`` the time the record was made.
"""

from pyspark.sql import types as T

# The nine landing fields, in the order the producing application writes them.
LANDING_FIELDS = [
    "nome",
    "sexo",
    "endereco",
    "telefone",
    "email",
    "foto",
    "nascimento",
    "profissao",
    "dt_update",
]

# Age-group labels, oldest first, and the unknown-age label.
GROUP_SENIOR = "Idoso"
GROUP_ADULT = "Adulto"
GROUP_TEEN = "Adolescente"
GROUP_CHILD = "Criança"

LANDING = T.StructType([T.StructField(f, T.StringType()) for f in LANDING_FIELDS])

# Landing as listed from the landing folder: file name and array position first.
LISTED_LANDING = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("record_pos", T.IntegerType()),
        *LANDING.fields,
    ]
)

BRONZE = T.StructType(
    [
        T.StructField("dt_update", T.TimestampType()),
        T.StructField("email", T.StringType()),
        T.StructField("endereco", T.StringType()),
        T.StructField("dt_nascimento", T.DateType()),
        T.StructField("nome", T.StringType()),
        T.StructField("profissao", T.StringType()),
        T.StructField("sexo", T.StringType()),
        T.StructField("telefone", T.StringType()),
    ]
)
BRONZE_COLUMNS = BRONZE.fieldNames()

SILVER = T.StructType(
    [
        *BRONZE.fields[:4],
        T.StructField("idade", T.IntegerType()),
        T.StructField("grupo_idade", T.StringType()),
        *BRONZE.fields[4:],
    ]
)
SILVER_COLUMNS = SILVER.fieldNames()

GOLD = T.StructType(
    [
        T.StructField("dt_base", T.DateType()),
        T.StructField("grupo_idade", T.StringType()),
        T.StructField("sexo", T.StringType()),
        T.StructField("idade_media", T.DoubleType()),
        T.StructField("total_users", T.LongType()),
    ]
)
GOLD_COLUMNS = GOLD.fieldNames()
GOLD_KEYS = ["dt_base", "grupo_idade", "sexo"]
GOLD_PARTITIONS = ["dt_base", "grupo_idade"]

USERS = T.StructType(
    [
        T.StructField("email", T.StringType()),
        T.StructField("nome", T.StringType()),
        T.StructField("sexo", T.StringType()),
        T.StructField("endereco", T.StringType()),
        T.StructField("telefone", T.StringType()),
        T.StructField("dt_nascimento", T.DateType()),
        T.StructField("profissao", T.StringType()),
        T.StructField("dt_update", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("merge_id", T.LongType()),
    ]
)
USERS_COLUMNS = USERS.fieldNames()

LAYER_SCHEMAS = {
    "landing": LANDING,
    "bronze": BRONZE,
    "silver": SILVER,
    "gold": GOLD,
}
