import hypothesis
import pytest
from tokenizers import Tokenizer

from docketry.llm.vocabulary import Vocabulary

hypothesis.settings.register_profile(
    "repeatable", deadline=None, database=None, derandomize=True
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="session")
def tokenizer(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")
