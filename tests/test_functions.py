"""Column functions: code normalisation, keys, fingerprints, portfolio type."""

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from snapdiff.functions import (
    account_number,
    concat_fingerprint,
    is_head_office,
    json_fingerprint,
    normalize_code,
    portfolio_type,
)


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


# Made-up stored codes, including deliberately malformed ones.
CODES = ["0010", "000", "12345678901", "C", "", " 742", "0-12", "N/D", "12\n", "007", None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_normalize_code_is_textual_in_any_ansi_mode(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = _one_column(spark, CODES, normalize_code)
        strict = _one_column(spark, CODES, lambda c: normalize_code(c, strict=True))
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == ["10", "0", "12345678901", "C", "", " 742", "0-12", "N/D", "12\n", "7", None]
    assert strict == ["10", "0", "12345678901", None, None, None, None, None, None, "7", None]


def test_head_office_loose_and_exact(spark):
    # Made-up tax ids.
    ids = ["77100012", "12345600000112", "1000101", "1000201", "0001", "12", None]
    loose = _one_column(spark, ids, is_head_office)
    exact = _one_column(spark, ids, lambda c: is_head_office(c, exact=True))
    # Branch 1000 with check digits 12 passes only the loose test.
    assert loose == [True, True, True, False, True, False, False]
    assert exact == [False, True, True, False, False, False, False]


def test_account_number_appends_check_digit(spark):
    df = spark.createDataFrame([("202", "9"), ("0202", "0"), (None, "1"), ("5", None)], "n string, d string")
    assert [r[0] for r in df.select(account_number("n", "d")).collect()] == ["2029", "02020", None, None]


# Digests of the stored-hash recipe (SHA-256 of the parts joined with nothing),
# as the downstream system holds them for these parts.
GOLDEN_DIGESTS = [
    (
        ["00000000-0000-0000-0000-000000000001", "Sociedade Esportiva Palmeiras - ATUALIZACAO NOME", "CAMPEAO"],
        "8d434b807a9e8f68afbdc5b8ac59abbcd1f0681b501f68d78774e6fcac830996",
    ),
    (
        ["00000000-0000-0000-0000-000000000004", "São Paulo Futebol Clube - INSERIDO", "NOVO"],
        "df07a8ccbcf26f46854da048e26e6162da566ed3140cf933e8fe49d660399d29",
    ),
    (["EMPRESA 105", "A", "CNPJ14 ATIVO"], "a99d9528b5b2df1fbc67cc88e5853746badedd3e235b910913a4681da0cd0813"),
    (["EMPRESA 28 EMPRESA 2", "A", "CNPJ14 ATIVO"], "1514f10b95d88d8372bb600ae8a91813f3c3bfa9d284c65b7e5fea3f25ee5462"),
    (["2", "seg2", "C2", "G2"], "1aac123d660ea3e4b4a7ed7298d42ef723b2adde919f99f97f1dbb1145135f55"),
    (["1", "seg1", "A", "101"], "c997840f4dbeea4c46f8059521f3eea02716b2e75c8fc632288d998ce94e902c"),
    (["RETAIL", "CONTA ATIVA"], "97f195189d31040bfc87d3568bc462e1ecff1233ad9d648a1bc0cdc899b82a37"),
    (
        ["Comercial Vasebe Ltda", "V", "ESTAB REGULAR"],
        "6cea1c1d1b2da64eefd3376c7cfad3af88c55e2d057a50b97bacc0c171110222",
    ),
]


@pytest.mark.parametrize("parts,digest", GOLDEN_DIGESTS)
def test_concat_fingerprint_matches_stored_digests(spark, parts, digest):
    cols = [f"c{i}" for i in range(len(parts))]
    df = spark.createDataFrame([tuple(parts)], ", ".join(f"{c} string" for c in cols))
    assert df.select(concat_fingerprint(cols)).first()[0] == digest
    assert hashlib.sha256("".join(parts).encode("utf-8")).hexdigest() == digest


def test_concat_fingerprint_null_and_collisions(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("a", None)], "x string, y string")
    plain = [r[0] for r in df.select(concat_fingerprint(["x", "y"])).collect()]
    js = [r[0] for r in df.select(json_fingerprint(["x", "y"])).collect()]
    assert plain[0] == plain[1] and plain[2] is None
    assert len(set(js)) == 3 and None not in js


def test_json_fingerprint_encoding(spark):
    values = ["Padaria Lôvaju ME", "E", "ESTAB REGULAR"]
    df = spark.createDataFrame([tuple(values)], "a string, b string, c string")
    assert (
        df.select(json_fingerprint(["a", "b", "c"])).first()[0]
        == "12198dfa83602d0e152f552ef17b10bb8741ad1d5733439d11623fd11eafe10c"
    )
    # Quotes, backslashes and control characters are escaped, other text is raw UTF-8
    # (made-up, deliberately awkward values).
    tricky = ['q"\\', "line\nbreak\x01", None, "ação"]
    df = spark.createDataFrame([tuple(tricky)], "a string, b string, c string, d string")
    expected = hashlib.sha256(json.dumps(tricky, ensure_ascii=False, separators=(",", ":")).encode()).hexdigest()
    assert df.select(json_fingerprint(["a", "b", "c", "d"])).first()[0] == expected


def test_portfolio_type_first_populated_pair(spark):
    # Made-up portfolio code pairs.
    rows = [
        ("700", "12", "81", "82", "91", "92"),  # manager present
        ("700", "", "81", "82", None, None),  # blank manager, SD pair
        ("700", None, None, "", "91", "92"),  # PA pair only
        ("700", "", "81", "82", "91", "92"),  # both pairs: SD first
        ("700", "", "81", "", "", "92"),  # no complete pair
        (" ", " ", None, None, None, None),  # a space counts as populated
    ]
    cols = [
        "cod_hierarquia_plataforma",
        "cod_hierarquia_gerente",
        "cod_celu_digl_ated",
        "cod_crtr_asst_celu_digl",
        "cod_plat_invt_clie",
        "cod_crtr_epct_invt",
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    assert [r[0] for r in df.select(portfolio_type()).collect()] == ["CO", "SD", "PA", "SD", "", "CO"]
