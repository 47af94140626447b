"""HTTP client for language models served through a chat-completions API."""

import json
import os
import urllib.request
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

URL_CONF_KEY = "spark.claimsift.hostedModel.url"
MODEL_NAME_CONF_KEY = "spark.claimsift.hostedModel.name"
RATE_LIMIT_CONF_KEY = "spark.claimsift.hostedModel.callsPerSecond"
API_KEY_ENV_VAR = "CLAIMSIFT_API_KEY"


@dataclass(frozen=True)
class HostedModel:
    """Sends one prompt per request to a hosted language model.

    Prompts contain claim details, so use a service approved for that data. The API key is read
    from the executor's environment and never appears in query plans or logs.
    """

    url: str
    name: str
    temperature: float = 0.2
    timeout_seconds: float = 60.0

    @classmethod
    def from_session(cls, spark: SparkSession) -> Self | None:
        """Create a client from the session config, or return None if no URL is configured."""
        url = spark.conf.get(URL_CONF_KEY, None)
        return cls(url, spark.conf.get(MODEL_NAME_CONF_KEY)) if url else None

    def __call__(self, prompt: str) -> str:
        body = {
            "model": self.name,
            "temperature": self.temperature,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(API_KEY_ENV_VAR):
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]
