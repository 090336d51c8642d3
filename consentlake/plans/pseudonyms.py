"""The training table for researchers, without e-mail addresses and serial numbers.

A pseudonym is a keyed hash (HMAC-SHA-256) of the value. Whoever guesses an
address cannot check the guess without the secret, and the same secret gives
the same pseudonyms in every release. The secret travels to the workers
inside the function, so it stands in no query plan, event log or table.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlake.schemas import ML_COLUMNS, STEP_TRAINER, TableSpec
from consentlake.sources.catalog import publish_to_catalog

PSEUDONYMISED_TRAINING_TABLE = TableSpec("pseudonymised_training_table", STEP_TRAINER, "pseudonymised", "parquet")
SHORTEST_SECRET = 16


def pseudonym(value: Column, purpose: str, secret: bytes) -> Column:
    """A text column's pseudonyms; equal values of different purposes get different ones."""

    def named(text: str) -> str:
        return hmac.new(secret, f"{purpose}:{text}".encode(), hashlib.sha256).hexdigest()

    def replace(values: pd.Series) -> pd.Series:
        return values.map({v: named(v) for v in values.dropna().unique()})

    return F.pandas_udf(replace, "string")(value)


def pseudonymised(machine_learning_curated: DataFrame, secret: bytes) -> DataFrame:
    """The training table with ``person`` and ``device`` in place of ``user`` and ``serialnumber``."""
    if len(secret) < SHORTEST_SECRET:
        raise ValueError(f"the secret needs at least {SHORTEST_SECRET} bytes")
    ml = machine_learning_curated
    others = [c for c in ML_COLUMNS if c not in ("user", "serialnumber")]
    return ml.select(
        pseudonym(ml["user"], "person", secret).alias("person"), pseudonym(ml["serialnumber"], "device", secret).alias("device"), *others
    )


def publish_pseudonymised(machine_learning_curated: DataFrame, secret: bytes, database: str, root: str) -> DataFrame:
    """Write and register the pseudonymised table, replacing an earlier one; returns it as stored."""
    return publish_to_catalog(pseudonymised(machine_learning_curated, secret), database, PSEUDONYMISED_TRAINING_TABLE, root)
