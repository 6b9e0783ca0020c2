"""The entities the job reconciles, as declarative specs.

Current specs (``ROOT``, ``ESTABLISHMENT``, ``PORTFOLIO``, ``ACCOUNT``) use the
key-driven status rule; the ``*_LEGACY`` specs reproduce the older job version,
which tracked other columns and labelled rows by their hashes alone.  Stored
hashes were computed with the plain concatenation recipe, so the presets keep
it byte for byte (see ``snapdiff.functions.fingerprint``).

Every spec keys both sides with ``normalize_code`` so that padded and
unpadded spellings of a code match, and deduplicates the lake in a declared
order so the surviving row never depends on file order.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from snapdiff.functions.codes import is_digit_code, normalize_code
from snapdiff.functions.fingerprint import concat_fingerprint
from snapdiff.functions.keys import account_number, is_head_office
from snapdiff.functions.portfolio import portfolio_type
from snapdiff.operators.rules import by_hash, by_key, by_presence
from snapdiff.operators.spec import (
    LAKE_HASH,
    STATE_HASH,
    EntitySpec,
    KeyPart,
    lake,
    lake_key,
    state,
    state_key,
)

# Entity names, in the order a run processes them.
CNPJ9 = "CNPJ9"
CNPJ14 = "CNPJ14"
CARTEIRA = "CARTEIRA"
CONTA = "CONTA"
ENTITY_ORDER = (CNPJ9, CNPJ14, CARTEIRA, CONTA)

# Links between entities, processed after them.  The first name's spelling is the one callers use.
CNPJ9_CARTEITA = "CNPJ9_CARTEITA"
CONTA_CLIENTE = "CONTA_CLIENTE"
CLIENTE_CARTEIRA = "CLIENTE_CARTEIRA"
CARTEIRA_CONTA = "CARTEIRA_CONTA"


def _hash_out():
    return F.coalesce(F.col(LAKE_HASH), F.col(STATE_HASH))


# --- root (company), represented by its head-office row ---------------------

_ROOT_ORDER = (
    "des_cpfcnpj_status",
    "des_nome_cliente_razao_social",
    "id_chave_cliente",
    "num_cpfcnpj14",
    "num_cpfcnpj",
)

ROOT = EntitySpec(
    name=CNPJ9,
    key=(
        KeyPart(
            "root",
            lake=lambda: normalize_code("num_cpfcnpj"),
            state=lambda: normalize_code("numerocnpj9"),
            lake_inputs=("num_cpfcnpj",),
            state_inputs=("numerocnpj9",),
        ),
    ),
    lake_filter=lambda: is_head_office("num_cpfcnpj14"),
    lake_filter_columns=("num_cpfcnpj14",),
    state_filter=lambda: is_digit_code("numerocnpj9"),
    dedupe_order=_ROOT_ORDER,
    lake_payload=_ROOT_ORDER,
    lake_hash=lambda: concat_fingerprint(
        ["id_chave_cliente", "des_nome_cliente_razao_social", "des_cpfcnpj_status"]
    ),
    rule=by_key,
    outputs=(
        ("id", lambda: state("id")),
        ("num_cpfcnpj", lambda: F.coalesce(lake("num_cpfcnpj"), state_key("root"))),
        (
            "des_nome_cliente_razao_social",
            lambda: F.coalesce(lake("des_nome_cliente_razao_social"), state("nome")),
        ),
        ("id_chave_cliente", lambda: F.coalesce(lake("id_chave_cliente"), state("empresaprincipalid"))),
        ("des_cpfcnpj_status", lambda: lake("des_cpfcnpj_status")),
        ("hash", _hash_out),
    ),
    key_columns=("num_cpfcnpj",),
    state_columns=("id", "numerocnpj9", "nome", "empresaprincipalid", "hash"),
)

# The older version had no validity filter on stored codes: text codes stay
# text, match nothing, and surface as deletes or inserts by their hashes.
ROOT_LEGACY = replace(ROOT, state_filter=None, rule=by_hash)

# Strict head-office test: branch 0001 exactly, so branch 1000 never counts.
ROOT_EXACT_HEAD_OFFICE = replace(ROOT, lake_filter=lambda: is_head_office("num_cpfcnpj14", exact=True))


# --- establishment (full tax id) --------------------------------------------

_ESTABLISHMENT_ORDER = (
    "cod_hierarquia_gq_segmento",
    "des_cpfcnpj14_status",
    "des_nome_cliente_razao_social",
    "id_chave_cliente",
    "num_cpfcnpj",
    "num_cpfcnpj14",
)

_ESTABLISHMENT_KEY = (
    KeyPart(
        "establishment",
        lake=lambda: normalize_code("num_cpfcnpj14"),
        state=lambda: normalize_code("cnpj"),
        lake_inputs=("num_cpfcnpj14",),
        state_inputs=("cnpj",),
    ),
)


def _establishment_outputs(with_segment: bool):
    outs = [
        ("id_chave_cliente", lambda: F.coalesce(lake("id_chave_cliente"), state("id"))),
        ("num_cpfcnpj14", lambda: F.coalesce(lake("num_cpfcnpj14"), state_key("establishment"))),
        ("cnpj9id", lambda: state("cnpj9id")),
        ("num_cpfcnpj", lambda: F.coalesce(lake("num_cpfcnpj"), normalize_code(state("cnpj9")))),
        ("des_nome_cliente_razao_social", lambda: lake("des_nome_cliente_razao_social")),
        ("des_cpfcnpj14_status", lambda: lake("des_cpfcnpj14_status")),
    ]
    if with_segment:
        outs.append(("cod_hierarquia_gq_segmento", lambda: lake("cod_hierarquia_gq_segmento")))
    outs.append(("hash", _hash_out))
    return tuple(outs)


ESTABLISHMENT = EntitySpec(
    name=CNPJ14,
    key=_ESTABLISHMENT_KEY,
    dedupe_order=_ESTABLISHMENT_ORDER,
    lake_payload=_ESTABLISHMENT_ORDER,
    lake_hash=lambda: concat_fingerprint(
        ["des_nome_cliente_razao_social", "cod_hierarquia_gq_segmento", "des_cpfcnpj14_status"]
    ),
    rule=by_key,
    outputs=_establishment_outputs(with_segment=True),
    key_columns=("num_cpfcnpj14",),
    state_columns=("id", "cnpj", "cnpj9", "cnpj9id", "hash"),
)

_ESTABLISHMENT_LEGACY_ORDER = (
    "des_cpfcnpj14_status",
    "des_nome_cliente_razao_social",
    "id_chave_cliente",
    "num_cpfcnpj",
    "num_cpfcnpj14",
)

# The older version tracked the customer id instead of the segment.
ESTABLISHMENT_LEGACY = EntitySpec(
    name=CNPJ14,
    key=_ESTABLISHMENT_KEY,
    dedupe_order=_ESTABLISHMENT_LEGACY_ORDER,
    lake_payload=_ESTABLISHMENT_LEGACY_ORDER,
    lake_hash=lambda: concat_fingerprint(
        ["id_chave_cliente", "des_nome_cliente_razao_social", "des_cpfcnpj14_status"]
    ),
    rule=by_hash,
    outputs=_establishment_outputs(with_segment=False),
    key_columns=("num_cpfcnpj14",),
    state_columns=("id", "cnpj", "cnpj9", "cnpj9id", "hash"),
)


# --- portfolio (a manager's book of customers) ------------------------------

_PORTFOLIO_ORDER = (
    "cod_celu_digl_ated",
    "cod_crtr_asst_celu_digl",
    "cod_crtr_epct_invt",
    "cod_hierarquia_gerente",
    "cod_hierarquia_plataforma",
    "cod_hierarquia_regiao",
    "cod_plat_invt_clie",
)

_PLATFORM = KeyPart(
    "plataforma",
    lake=lambda: normalize_code("cod_hierarquia_plataforma"),
    state=lambda: normalize_code("plataforma"),
    lake_inputs=("cod_hierarquia_plataforma",),
    state_inputs=("plataforma",),
)
_MANAGER = KeyPart(
    "numero",
    lake=lambda: normalize_code("cod_hierarquia_gerente"),
    state=lambda: normalize_code("numero"),
    lake_inputs=("cod_hierarquia_gerente",),
    state_inputs=("numero",),
)
_SEGMENT = KeyPart(
    "segmento",
    lake=lambda: F.col("cod_hierarquia_gq_segmento"),
    state=lambda: F.col("segmento"),
    lake_inputs=("cod_hierarquia_gq_segmento",),
    state_inputs=("segmento",),
)
_SEGMENT_NAME = KeyPart(
    "segmentonegocio",
    lake=lambda: F.col("des_segmentacao"),
    state=lambda: F.col("segmentonegocio"),
    lake_inputs=("des_segmentacao",),
    state_inputs=("segmentonegocio",),
)

PORTFOLIO = EntitySpec(
    name=CARTEIRA,
    key=(_SEGMENT_NAME, _SEGMENT, _PLATFORM, _MANAGER),
    dedupe_order=_PORTFOLIO_ORDER,
    lake_payload=_PORTFOLIO_ORDER + ("des_segmentacao", "cod_hierarquia_gq_segmento"),
    lake_derived=(("tipo_carteira", portfolio_type),),
    few_keys=True,
    lake_hash=None,
    state_hash=None,
    rule=by_presence,
    outputs=(
        ("id", lambda: state("id")),
        ("segmentonegocio", lambda: F.coalesce(lake("des_segmentacao"), state_key("segmentonegocio"))),
        ("segmento", lambda: F.coalesce(lake("cod_hierarquia_gq_segmento"), state_key("segmento"))),
        ("plataforma", lambda: F.coalesce(lake("cod_hierarquia_plataforma"), state_key("plataforma"))),
        ("numero", lambda: F.coalesce(lake("cod_hierarquia_gerente"), state_key("numero"))),
        ("regiao", lambda: F.coalesce(lake("cod_hierarquia_regiao"), state("regiao"))),
        ("tipo", lambda: F.coalesce(lake("tipo_carteira"), state("tipo"))),
    ),
    key_columns=("segmentonegocio", "segmento", "plataforma", "numero"),
    state_columns=("id", "segmentonegocio", "segmento", "plataforma", "numero", "regiao", "tipo"),
)

_PORTFOLIO_LEGACY_ORDER = (
    "cod_hierarquia_gerente",
    "cod_hierarquia_plataforma",
    "cod_hierarquia_regiao",
    "des_segmentacao",
)

# Three-part key that is also the hashed content: an update only means that
# the stored hash is stale.
PORTFOLIO_LEGACY = EntitySpec(
    name=CARTEIRA,
    key=(_SEGMENT, _PLATFORM, _MANAGER),
    dedupe_order=_PORTFOLIO_LEGACY_ORDER,
    lake_payload=_PORTFOLIO_LEGACY_ORDER + ("cod_hierarquia_gq_segmento",),
    few_keys=True,
    lake_hash=lambda: concat_fingerprint(
        ["cod_hierarquia_gq_segmento", "cod_hierarquia_plataforma", "cod_hierarquia_gerente"]
    ),
    rule=by_hash,
    outputs=(
        ("id", lambda: state("id")),
        ("des_segmentacao", lambda: lake("des_segmentacao")),
        ("cod_hierarquia_gq_segmento", lambda: F.coalesce(lake("cod_hierarquia_gq_segmento"), state_key("segmento"))),
        ("cod_hierarquia_plataforma", lambda: F.coalesce(lake("cod_hierarquia_plataforma"), state_key("plataforma"))),
        ("cod_hierarquia_gerente", lambda: F.coalesce(lake("cod_hierarquia_gerente"), state_key("numero"))),
        ("cod_hierarquia_regiao", lambda: lake("cod_hierarquia_regiao")),
        ("hash", _hash_out),
    ),
    key_columns=("cod_hierarquia_gq_segmento", "cod_hierarquia_plataforma", "cod_hierarquia_gerente"),
    state_columns=("id", "segmento", "plataforma", "numero", "hash"),
)


# --- account ------------------------------------------------------------------

_ACCOUNT_KEY = (
    KeyPart(
        "agencia",
        lake=lambda: normalize_code("num_agencia"),
        state=lambda: normalize_code("agencia"),
        lake_inputs=("num_agencia",),
        state_inputs=("agencia",),
    ),
    KeyPart(
        "conta",
        lake=lambda: normalize_code(account_number("num_conta", "num_conta_dac")),
        state=lambda: normalize_code("numeroconta"),
        lake_inputs=("num_conta", "num_conta_dac"),
        state_inputs=("numeroconta",),
    ),
)

_ACCOUNT_ORDER = (
    "cod_conta_gestora",
    "cod_hierarquia_gq_segmento",
    "dat_inicio_relacionamento_harmonizado",
    "des_segmentacao",
    "id_chave_cliente",
    "id_chave_conta",
    "num_agencia",
    "num_conta",
    "num_conta_dac",
)

# Accounts are not deduplicated: a shared or repeated account yields one row
# per lake row, as the downstream has always received them.
ACCOUNT = EntitySpec(
    name=CONTA,
    key=_ACCOUNT_KEY,
    dedupe_order=None,
    lake_payload=_ACCOUNT_ORDER,
    lake_hash=lambda: concat_fingerprint(
        ["cod_hierarquia_gq_segmento", "des_segmentacao", "id_chave_cliente", "cod_conta_gestora"]
    ),
    rule=by_key,
    outputs=(
        ("id_chave_conta", lambda: lake("id_chave_conta")),
        ("agencia", lambda: F.coalesce(lake("num_agencia"), state_key("agencia"))),
        ("numeroconta", lambda: F.coalesce(account_number("num_conta", "num_conta_dac"), state_key("conta"))),
        ("cod_hierarquia_gq_segmento", lambda: lake("cod_hierarquia_gq_segmento")),
        ("des_segmentacao", lambda: lake("des_segmentacao")),
        ("dat_inicio_relacionamento_harmonizado", lambda: lake("dat_inicio_relacionamento_harmonizado")),
        ("cod_conta_gestora", lambda: lake("cod_conta_gestora")),
        ("hash", _hash_out),
    ),
    key_columns=("agencia", "numeroconta"),
    state_columns=("id", "agencia", "numeroconta", "hash"),
)

# One lake row per account key, so shared accounts do not multiply rows.
ACCOUNT_DEDUPED = replace(ACCOUNT, dedupe_order=_ACCOUNT_ORDER)

ACCOUNT_LEGACY = EntitySpec(
    name=CONTA,
    key=_ACCOUNT_KEY,
    dedupe_order=None,
    lake_payload=("des_segmentacao", "num_agencia", "num_conta", "num_conta_dac", "des_conta_status"),
    lake_hash=lambda: concat_fingerprint(["des_segmentacao", "des_conta_status"]),
    rule=by_hash,
    outputs=(
        ("id", lambda: state("id")),
        ("des_segmentacao", lambda: lake("des_segmentacao")),
        ("num_agencia", lambda: F.coalesce(lake("num_agencia"), state_key("agencia"))),
        ("numeroconta", lambda: F.coalesce(account_number("num_conta", "num_conta_dac"), state_key("conta"))),
        ("des_conta_status", lambda: lake("des_conta_status")),
        ("hash", _hash_out),
    ),
    key_columns=("num_agencia", "numeroconta"),
    state_columns=("id", "agencia", "numeroconta", "hash"),
)


# --- links between entities --------------------------------------------------------


def link_spec(name: str, parts: tuple[KeyPart, ...]) -> EntitySpec:
    """A link between entities: the lake holds one for every distinct combination of the key parts.

    Nothing but the key is tracked, so an update means that the stored hash is
    stale.  Key columns are named as in the state table and hold normalised codes.
    """
    columns = {part.state_inputs[0]: part.name for part in parts}

    def value(part: str):
        return lambda: F.coalesce(lake_key(part), state_key(part))

    return EntitySpec(
        name=name,
        key=parts,
        dedupe_order=(),
        few_keys=True,
        lake_hash=lambda: concat_fingerprint([lake_key(part.name) for part in parts]),
        outputs=(("id", lambda: state("id")), *((column, value(part)) for column, part in columns.items()), ("hash", _hash_out)),
        key_columns=tuple(columns),
        state_columns=("id", *columns, "hash"),
    )


_PORTFOLIO_KEY = PORTFOLIO.key
ROOT_PORTFOLIO_LINK = link_spec(CNPJ9_CARTEITA, (*ROOT.key, *_PORTFOLIO_KEY))
ACCOUNT_CUSTOMER_LINK = link_spec(CONTA_CLIENTE, (*_ACCOUNT_KEY, *_ESTABLISHMENT_KEY))
CUSTOMER_PORTFOLIO_LINK = link_spec(CLIENTE_CARTEIRA, (*_ESTABLISHMENT_KEY, *_PORTFOLIO_KEY))
PORTFOLIO_ACCOUNT_LINK = link_spec(CARTEIRA_CONTA, (*_PORTFOLIO_KEY, *_ACCOUNT_KEY))

LINK_SPECS = {
    CNPJ9_CARTEITA: ROOT_PORTFOLIO_LINK,
    CONTA_CLIENTE: ACCOUNT_CUSTOMER_LINK,
    CLIENTE_CARTEIRA: CUSTOMER_PORTFOLIO_LINK,
    CARTEIRA_CONTA: PORTFOLIO_ACCOUNT_LINK,
}


CURRENT_SPECS = {CNPJ9: ROOT, CNPJ14: ESTABLISHMENT, CARTEIRA: PORTFOLIO, CONTA: ACCOUNT}
LEGACY_SPECS = {CNPJ9: ROOT_LEGACY, CNPJ14: ESTABLISHMENT_LEGACY, CARTEIRA: PORTFOLIO_LEGACY, CONTA: ACCOUNT_LEGACY}

ALL_SPECS = CURRENT_SPECS | LINK_SPECS

# State table of each entity, current and legacy.
CURRENT_STATE_TABLES = {
    CNPJ9: "state_root",
    CNPJ14: "state_establishment",
    CARTEIRA: "state_portfolio",
    CONTA: "state_account",
}
LEGACY_STATE_TABLES = {
    CNPJ9: "state_root",
    CNPJ14: "state_establishment_legacy",
    CARTEIRA: "state_portfolio",
    CONTA: "state_account_legacy",
}
LINK_STATE_TABLES = {
    CNPJ9_CARTEITA: "state_root_portfolio_link",
    CONTA_CLIENTE: "state_account_customer_link",
    CLIENTE_CARTEIRA: "state_customer_portfolio_link",
    CARTEIRA_CONTA: "state_portfolio_account_link",
}
ALL_STATE_TABLES = CURRENT_STATE_TABLES | LINK_STATE_TABLES
