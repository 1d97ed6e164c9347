"""Load a stance model by name or path."""

from stancetide.models.lexicon import LexiconScorer
from stancetide.models.onnx_model import OnnxScorer
from stancetide.models.scorer import Scorer
from stancetide.models.subwords import SubwordEncoder, SubwordScorer
from stancetide.models.trained import TrainedScorer
from stancetide.sources.folders import Folder
from stancetide.sources.tables import TableReader

LEXICON = "lexicon"
SUBWORD = "subword"
TRANSFORMER = "transformer"


def load_scorer(tables: TableReader, name: str) -> Scorer:
    """Load a table-backed model by name, an `.onnx` file, or a trained model's directory."""
    if name == LEXICON:
        return LexiconScorer(tables.read("stance_lexicon"))
    if name == SUBWORD:
        return SubwordScorer(tables.read("model_vocab"))
    if name == TRANSFORMER:
        encoder = SubwordEncoder.from_table(tables.read("model_vocab")).numbered()
        return OnnxScorer.from_table(tables.read("stance_transformer"), encoder)
    location = Folder(tables.spark, name)
    if name.endswith(".onnx"):
        return OnnxScorer.from_file(
            location, SubwordEncoder.from_table(tables.read("model_vocab"))
        )
    return TrainedScorer.load(location)
