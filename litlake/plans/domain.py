"""Names, keys and constants of the literacy lake.

Only the jobs use these; the operators take columns and values as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litlake.sources.catalog import read_source

# Composite keys that gate the clean layer.
STATE_KEY = ("ano", "sigla_uf", "rede")
MUNICIPAL_KEY = ("ano", "id_municipio", "rede")
NATIONAL_GOAL_KEY = ("ano", "rede")
STUDENT_KEY = ("id_aluno", "ano")

# Goal tables name the school network with a label; results use a code.
# Exact labels only: case, blanks and Unicode form count ("Pública" is the
# precomposed form).
NETWORK_LABEL_TO_CODE = {"Municipal": "3", "Pública": "6"}

# Goal columns are named meta_alfabetizacao_<year>; goals apply from 2024 on.
GOAL_PREFIX = "meta_alfabetizacao_"
FIRST_GOAL_YEAR = 2024

# A student is literate at or above this proficiency score.
LITERACY_CUTOFF = 743.0

# Network codes: 6 is the whole public network in municipal results, 5 in
# state results; student microdata counts public schools as 1, 2 and 3.
PUBLIC_NETWORK_MUNICIPAL = "6"
PUBLIC_NETWORK_STATE = "5"
PUBLIC_STUDENT_NETWORKS = ("1", "2", "3")

GOAL_TABLES = (
    ("meta_alfabetizacao_brasil", NATIONAL_GOAL_KEY),
    ("meta_alfabetizacao_uf", STATE_KEY),
    ("meta_alfabetizacao_municipio", MUNICIPAL_KEY),
)


class Sources:
    """Lazy readers for the source tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark, self.source_dir = spark, source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_source(self.spark, self.source_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)
