"""The Gold star schema: four dimensions and one fact, derived from Silver.

Dimensions link to the fact by natural key; there are no surrogate keys.
The supplier dimension is distinct on (tax id, name), so the tax id alone is
not unique there.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.schemas import DIM_MEMBER_COLUMNS, FACT_COLUMNS

# Member attributes carried onto fact rows.
MEMBER_ATTRIBUTES = ["nome_deputado", "sigla_partido", "sigla_uf", "id_legislatura"]


def dim_member(members: DataFrame) -> DataFrame:
    """Distinct Silver member rows in Gold column order; a null id stays."""
    return members.select(*DIM_MEMBER_COLUMNS).distinct()


def dim_party(members: DataFrame) -> DataFrame:
    """Distinct non-null parties of the roster, with or without expenses."""
    return members.select("sigla_partido").where(F.col("sigla_partido").isNotNull()).distinct()


def dim_supplier(expenses: DataFrame) -> DataFrame:
    """Distinct (tax id, name) pairs with both parts present, compared as exact text."""
    both = F.col("cnpj_cpf_fornecedor").isNotNull() & F.col("nome_fornecedor").isNotNull()
    return expenses.select("cnpj_cpf_fornecedor", "nome_fornecedor").where(both).distinct()


def dim_category(expenses: DataFrame) -> DataFrame:
    """Distinct non-null expense types, exact text (case and spaces count)."""
    return expenses.select("tipo_despesa").where(F.col("tipo_despesa").isNotNull()).distinct()


def fact_expenses(expenses: DataFrame) -> DataFrame:
    """Every Silver expense row reordered to the fact's columns; nothing dropped."""
    return expenses.select(*FACT_COLUMNS)


def fact_with_member(fact: DataFrame, members: DataFrame) -> DataFrame:
    """Each fact row with its member's attributes (null for unknown members).

    A left outer equi-join on ``id_deputado``. The member side has at most
    one row per id, so no fact row is repeated or dropped. Spark broadcasts
    the member side when its measured size is under the broadcast threshold
    and falls back to a sort-merge join otherwise; adaptive execution splits
    a skewed member's partition.
    """
    m = members.select(F.col("id_deputado").alias("_mid"), *MEMBER_ATTRIBUTES)
    joined = fact.join(m, fact["id_deputado"] == m["_mid"], "left")
    return joined.select(*[fact[c] for c in FACT_COLUMNS], *[m[c] for c in MEMBER_ATTRIBUTES])


# --- Reference SQL (DuckDB dialect), over the tables of ``plans.silver`` ---------

DIM_MEMBER_SQL = "SELECT * FROM dim_member"
DIM_PARTY_SQL = "SELECT DISTINCT sigla_partido FROM silver_members WHERE sigla_partido IS NOT NULL"
DIM_SUPPLIER_SQL = """SELECT DISTINCT cnpj_cpf_fornecedor, nome_fornecedor FROM silver_expenses
WHERE cnpj_cpf_fornecedor IS NOT NULL AND nome_fornecedor IS NOT NULL"""
DIM_CATEGORY_SQL = "SELECT DISTINCT tipo_despesa FROM silver_expenses WHERE tipo_despesa IS NOT NULL"
FACT_EXPENSES_SQL = "SELECT * FROM fact_expenses"
FACT_WITH_MEMBER_SQL = """SELECT f.*, d.nome_deputado, d.sigla_partido, d.sigla_uf, d.id_legislatura
FROM fact_expenses f LEFT JOIN dim_member d ON f.id_deputado = d.id_deputado"""
