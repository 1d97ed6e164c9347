"""Read and write model cards, the JSON metadata that describes a saved model."""

import json

from pyspark.sql import functions as F

from stancetide.sources.folders import Folder

_MODEL_CARD_NAME = "card"


def write_model_card(model_dir: Folder, kind: str, **metadata) -> None:
    """Write the model card. Call this last, since the card marks the saved model as complete."""
    card_df = model_dir.spark.range(0, 1, 1, 1).select(
        F.lit(json.dumps({"kind": kind, **metadata}))
    )
    card_df.write.text((model_dir / _MODEL_CARD_NAME).path)


def read_model_card(model_dir: Folder) -> dict:
    """Read the card of the model saved in `model_dir`."""
    return json.loads(
        model_dir.spark.read.text((model_dir / _MODEL_CARD_NAME).path).first().value
    )
