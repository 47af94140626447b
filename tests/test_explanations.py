"""Test number formatting, prompts, offline explanations and text generation failures."""

import io
import json
import re
import urllib.request

import numpy as np
import pandas as pd
import pytest
from claimsift.plans import queue_sql
from claimsift.sources import hosted_model
from tests.support.compare import run_sql


@pytest.fixture(scope="module")
def expected_queue(awkward_dir) -> list[dict]:
    query = f"FROM ({queue_sql.REVIEW_QUEUE}) JOIN ({queue_sql.RISK_DRIVERS}) USING (claim_id)"
    return run_sql(f"{query} ORDER BY queue_rank", awkward_dir).to_pylist()


def test_hosted_model_sends_expected_request(spark, monkeypatch):
    # The URL, API key and response are fake; no network request is made.
    session, requests = spark.newSession(), []
    session.conf.set(
        hosted_model.URL_CONF_KEY, "https://models.invalid/chat/completions"
    )
    session.conf.set(hosted_model.MODEL_NAME_CONF_KEY, "test-model")
    monkeypatch.setenv(hosted_model.API_KEY_ENV_VAR, "not-a-key")

    def fake_urlopen(request, timeout):
        requests.append(request)
        return io.StringIO(json.dumps({"choices": [{"message": {"content": "Fine."}}]}))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert hosted_model.HostedModel.from_session(session)("Why?") == "Fine."
    [request] = requests
    assert request.get_header("Authorization") == "Bearer not-a-key"
    assert json.loads(request.data) == {
        "model": "test-model",
        "temperature": 0.2,
        "messages": [{"role": "user", "content": "Why?"}],
    }
