"""Logs that can be shared without naming client hosts."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pseudonymize_clients(df: DataFrame, key: str) -> DataFrame:
    """``df`` with ``client`` in place of ``host``: the host's HMAC-SHA256 under ``key``, in hex.

    A host has the same client in every log and run with the same key, and
    another one under another key.  Without the key a client can't be traced
    back, not even by trying all addresses, so keep it secret and long.  Hosts
    compare exactly; a NULL host has no client.

    The hash is computed in Python because a key in a SQL expression would show
    in query plans and event logs.
    """
    if not key:
        raise ValueError("the key must not be empty")
    secret = key.encode()

    @F.pandas_udf("string")
    def client(hosts: pd.Series) -> pd.Series:
        names = hosts.dropna().unique()
        return hosts.map({h: hmac.new(secret, h.encode(), hashlib.sha256).hexdigest() for h in names})

    return df.select(client("host").alias("client"), *(c for c in df.columns if c != "host"))
