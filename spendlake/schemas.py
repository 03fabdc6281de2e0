"""Entity definitions: raw field names, Silver columns and their types.

The raw API fields arrive as text. Silver renames them to snake case and
gives them types; the Gold tables reorder the same columns. Keeping the
definitions here lets every operator take them as data.
"""

from pyspark.sql import types as T

# Raw member fields in source order, and their Silver names.
MEMBER_RENAMES = {
    "id": "id_deputado",
    "uri": "uri_deputado",
    "nome": "nome_deputado",
    "siglaPartido": "sigla_partido",
    "uriPartido": "uri_partido",
    "siglaUf": "sigla_uf",
    "idLegislatura": "id_legislatura",
    "urlFoto": "url_foto",
    "email": "email",
}
MEMBER_RAW_FIELDS = list(MEMBER_RENAMES)

# Raw expense fields in source order, and their Silver names.
EXPENSE_RENAMES = {
    "idDeputado": "id_deputado",
    "ano": "ano",
    "mes": "mes",
    "tipoDespesa": "tipo_despesa",
    "codDocumento": "cod_documento",
    "tipoDocumento": "tipo_documento",
    "codTipoDocumento": "cod_tipo_documento",
    "dataDocumento": "data_documento",
    "numDocumento": "num_documento",
    "valorDocumento": "valor_documento",
    "urlDocumento": "url_documento",
    "nomeFornecedor": "nome_fornecedor",
    "cnpjCpfFornecedor": "cnpj_cpf_fornecedor",
    "valorLiquido": "valor_liquido",
    "valorGlosa": "valor_glosa",
    "numRessarcimento": "num_ressarcimento",
    "codLote": "cod_lote",
    "parcela": "parcela",
}
EXPENSE_RAW_FIELDS = list(EXPENSE_RENAMES)
# Fields of an expense record as the API sends it (the extractor adds idDeputado).
EXPENSE_RECORD_FIELDS = [f for f in EXPENSE_RAW_FIELDS if f != "idDeputado"]

MONEY = T.DecimalType(18, 2)

# Silver column -> (type, cast kind). Kinds: "int" whole-number text,
# "money" decimal text, "date" leading ISO date, "text" unchanged.
MEMBER_TYPES = {
    "id_deputado": (T.LongType(), "int"),
    "uri_deputado": (T.StringType(), "text"),
    "nome_deputado": (T.StringType(), "text"),
    "sigla_partido": (T.StringType(), "text"),
    "uri_partido": (T.StringType(), "text"),
    "sigla_uf": (T.StringType(), "text"),
    "id_legislatura": (T.LongType(), "int"),
    "url_foto": (T.StringType(), "text"),
    "email": (T.StringType(), "text"),
}

EXPENSE_TYPES = {
    "id_deputado": (T.LongType(), "int"),
    "ano": (T.LongType(), "int"),
    "mes": (T.LongType(), "int"),
    "tipo_despesa": (T.StringType(), "text"),
    "cod_documento": (T.LongType(), "int"),
    "tipo_documento": (T.StringType(), "text"),
    "cod_tipo_documento": (T.LongType(), "int"),
    "data_documento": (T.DateType(), "date"),
    "num_documento": (T.StringType(), "text"),
    "valor_documento": (MONEY, "money"),
    "url_documento": (T.StringType(), "text"),
    "nome_fornecedor": (T.StringType(), "text"),
    "cnpj_cpf_fornecedor": (T.StringType(), "text"),
    "valor_liquido": (MONEY, "money"),
    "valor_glosa": (MONEY, "money"),
    "num_ressarcimento": (T.StringType(), "text"),
    "cod_lote": (T.LongType(), "int"),
    "parcela": (T.LongType(), "int"),
}

# Silver column order.
SILVER_MEMBER_COLUMNS = list(MEMBER_TYPES) + ["data_carga"]
SILVER_EXPENSE_COLUMNS = list(EXPENSE_TYPES) + [
    "ano_referencia",
    "mes_referencia",
    "data_carga",
]

# Deduplication keys. Members keep the first record per id; expenses keep
# the last record per key within a reference period. Nulls compare equal.
MEMBER_KEY = ["id_deputado"]
EXPENSE_KEY = ["id_deputado", "ano", "mes", "cod_documento", "cod_lote", "parcela"]
PERIOD = ["ano_referencia", "mes_referencia"]

# Gold column orders.
DIM_MEMBER_COLUMNS = [
    "id_deputado",
    "nome_deputado",
    "sigla_partido",
    "sigla_uf",
    "id_legislatura",
    "uri_deputado",
    "uri_partido",
    "url_foto",
    "email",
    "data_carga",
]
FACT_COLUMNS = [
    "id_deputado",
    "ano",
    "mes",
    "ano_referencia",
    "mes_referencia",
    "tipo_despesa",
    "cod_documento",
    "tipo_documento",
    "cod_tipo_documento",
    "data_documento",
    "num_documento",
    "valor_documento",
    "valor_liquido",
    "valor_glosa",
    "num_ressarcimento",
    "cod_lote",
    "parcela",
    "nome_fornecedor",
    "cnpj_cpf_fornecedor",
    "url_documento",
    "data_carga",
]

# Columns the quality suites require to exist.
MEMBER_REQUIRED = [
    "id_deputado",
    "nome_deputado",
    "sigla_partido",
    "sigla_uf",
    "id_legislatura",
    "data_carga",
]
EXPENSE_REQUIRED = [
    "id_deputado",
    "ano",
    "mes",
    "tipo_despesa",
    "cod_documento",
    "data_documento",
    "valor_documento",
    "nome_fornecedor",
    "cnpj_cpf_fornecedor",
    "valor_liquido",
    "valor_glosa",
    "cod_lote",
    "parcela",
    "ano_referencia",
    "mes_referencia",
    "data_carga",
]
MONEY_COLUMNS = ["valor_documento", "valor_liquido", "valor_glosa"]

# Names of the Gold tables and views.
GOLD_TABLES = ["dim_deputado", "dim_partido", "dim_fornecedor", "dim_tipo_despesa", "fato_despesas"]
GOLD_VIEWS = [
    "vw_kpis_gerais",
    "vw_ranking_deputados",
    "vw_ranking_partidos",
    "vw_ranking_ufs",
    "vw_ranking_fornecedores",
    "vw_ranking_tipos_despesa",
    "vw_evolucao_mensal",
]


def raw_string_schema(fields) -> T.StructType:
    """All-text schema for raw records: every field a nullable string."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])
