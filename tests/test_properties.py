"""Property tests: normalisation against a plain model, survivors under any input order."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from snapdiff.functions.codes import normalize_code
from snapdiff.operators.diff import diff
from snapdiff.plans import entities as E

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def model(code, strict):
    if code is not None and code != "" and all(c in string.digits for c in code):
        return code.lstrip("0") or "0"
    return None if strict or code is None else code


codes = st.one_of(
    st.none(),
    st.text(alphabet="0123456789", max_size=25),
    st.text(alphabet="0 12-\n/Nx٣", max_size=8),
)


@SETTINGS
@given(st.lists(codes, min_size=1, max_size=30))
def test_normalize_code_matches_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = df.select(normalize_code("x"), normalize_code("x", strict=True)).collect()
    assert [tuple(r) for r in got] == [(model(v, False), model(v, True)) for v in values]


names = st.sampled_from(["ALPHA", "alpha", "BETA", "Ação", "Acao", " ALPHA", None])
segments = st.sampled_from(["A", "B", "", None])


def _norm(x):
    if x is not None and x != "" and all(c in string.digits for c in x):
        return x.lstrip("0") or "0"
    return x


def _sha(*parts):
    import hashlib

    if any(p is None for p in parts):
        return None
    return hashlib.sha256("".join(parts).encode("utf-8")).hexdigest()


def _model_establishment_delta(lake_rows, state_rows):
    """The establishment delta computed by hand: survivors, full outer match, key-driven status."""
    order = list(E.ESTABLISHMENT.dedupe_order)
    survivors = {}
    for r in lake_rows:
        k = _norm(r["num_cpfcnpj14"])
        if k is None:
            continue
        rank = [(r.get(c) is None, (r.get(c) or "").encode()) for c in order]
        if k not in survivors or rank < survivors[k][0]:
            survivors[k] = (rank, r)
    out = []
    matched = set()
    for srow in state_rows:
        sk = _norm(srow["cnpj"])
        if sk is None:
            continue
        if sk in survivors:
            matched.add(sk)
            r = survivors[sk][1]
            lh = _sha(r["des_nome_cliente_razao_social"], r["cod_hierarquia_gq_segmento"], r["des_cpfcnpj14_status"])
            if lh is not None and srow["hash"] is not None and lh != srow["hash"]:
                out.append((r["id_chave_cliente"] or srow["id"], r["num_cpfcnpj14"], srow["cnpj9id"],
                            r["num_cpfcnpj"] if r["num_cpfcnpj"] is not None else _norm(srow["cnpj9"]),
                            r["des_nome_cliente_razao_social"], r["des_cpfcnpj14_status"],
                            r["cod_hierarquia_gq_segmento"], lh, "U"))
        else:
            out.append((srow["id"], sk, srow["cnpj9id"], _norm(srow["cnpj9"]), None, None, None, srow["hash"], "D"))
    for k, (_, r) in survivors.items():
        if k not in matched:
            lh = _sha(r["des_nome_cliente_razao_social"], r["cod_hierarquia_gq_segmento"], r["des_cpfcnpj14_status"])
            out.append((r["id_chave_cliente"], r["num_cpfcnpj14"], None, r["num_cpfcnpj"],
                        r["des_nome_cliente_razao_social"], r["des_cpfcnpj14_status"],
                        r["cod_hierarquia_gq_segmento"], lh, "I"))
    return sorted(out, key=repr)


tax_ids = st.sampled_from(["1000101", "01000101", "001000101", "2000102", "2000102", "X-9", "", None])
lake_rows_strategy = st.lists(
    st.fixed_dictionaries({
        "num_cpfcnpj14": tax_ids,
        "num_cpfcnpj": st.sampled_from(["1", "01", None]),
        "des_nome_cliente_razao_social": names,
        "cod_hierarquia_gq_segmento": segments,
        "des_cpfcnpj14_status": st.sampled_from(["ATIVO", None]),
        "id_chave_cliente": st.sampled_from(["c1", "c2", None]),
    }),
    max_size=10,
)
state_rows_strategy = st.lists(
    st.fixed_dictionaries({
        "id": st.sampled_from(["s1", "s2", "s3"]),
        "cnpj": tax_ids,
        "cnpj9": st.sampled_from(["1", "0001", None]),
        "cnpj9id": st.sampled_from(["r1", None]),
        "hash": st.sampled_from([None, "stale", _sha("ALPHA", "A", "ATIVO"), _sha("BETA", "B", "ATIVO")]),
    }),
    max_size=6,
)


def _model_account_delta(lake_rows, state_rows):
    """The account delta by hand: every lake row, m x k pairs per key, key-driven status."""
    def lake_key(r):
        number = None if r["num_conta"] is None or r["num_conta_dac"] is None else r["num_conta"] + r["num_conta_dac"]
        return (_norm(r["num_agencia"]), _norm(number)), number

    out = []
    state_keys = {}
    for s in state_rows:
        k = (_norm(s["agencia"]), _norm(s["numeroconta"]))
        if None not in k:
            state_keys.setdefault(k, []).append(s)
    lake_keys = set()
    for r in lake_rows:
        k, number = lake_key(r)
        if None in k:
            continue
        lake_keys.add(k)
        lh = _sha("A", "S", r["id_chave_cliente"], "G")
        base = (r["id_chave_conta"], r["num_agencia"], number, "A", "S", "2020", "G")
        if k not in state_keys:
            out.append((*base, lh, "I"))
        for s in state_keys.get(k, []):
            if lh is not None and s["hash"] is not None and lh != s["hash"]:
                out.append((*base, lh, "U"))
    for k, states in state_keys.items():
        if k not in lake_keys:
            for s in states:
                out.append((None, k[0], k[1], None, None, None, None, s["hash"], "D"))
    return sorted(out, key=repr)


codes_small = st.sampled_from(["12", "012", "0012", "X", None])
account_lake_strategy = st.lists(
    st.fixed_dictionaries({
        "num_agencia": codes_small,
        "num_conta": st.sampled_from(["34", "034", "S/N", None]),
        "num_conta_dac": st.sampled_from(["5", None]),
        "id_chave_conta": st.sampled_from(["a1", "a2"]),
        "id_chave_cliente": st.sampled_from(["c1", "c2", None]),
    }),
    max_size=8,
)
account_state_strategy = st.lists(
    st.fixed_dictionaries({
        "agencia": codes_small,
        "numeroconta": st.sampled_from(["345", "0345", "S/N5", None]),
        "hash": st.sampled_from([None, "stale", _sha("A", "S", "c1", "G")]),
    }),
    max_size=6,
)
