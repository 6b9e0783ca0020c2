"""Links between entities as entities of a full run, on hand-written rows."""

import pytest
from snapdiff.operators.diff import diff
from snapdiff.plans.runs import UnknownEntity, sync_all_entities

COLUMNS = ["id", "agencia", "numeroconta", "cnpj", "hash", "status", "datacriacao"]
TYPES = {"id": "bigint"}


def held(customer: str | None, branch: str, number: str | None, digit: str = "1") -> dict:
    return {"num_cpfcnpj14": customer, "num_agencia": branch, "num_conta": number, "num_conta_dac": digit}


def test_unknown_link_is_refused_before_reading(spark):
    with pytest.raises(UnknownEntity):
        sync_all_entities(spark, "/no/such/folder", "CNPJ9,CONTA_CARTEIRA")
