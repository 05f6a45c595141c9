import os
import random

import pytest

from quayside.llm.tables import ship_package

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi pi rho sigma tau upsilon phi chi psi omega".split()


@pytest.fixture(scope="session", autouse=True)
def package_on_executors(spark):
    ship_package(spark)


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty, blank, tiny, long, exact and near copies, shared passages, other scripts."""
    rng = random.Random(5)
    base, passage = sentence(rng, 120), sentence(rng, 60)
    near = base.split()
    near[50] = "changed"
    texts = [None, "", " \n\t ", "one", "one two", "One TWO", "one two three four five", base, base, " ".join(near), base.upper()]
    texts += [sentence(rng, 40) + "\n" + passage + "\n" + sentence(rng, 40) for _ in range(6)]
    texts += ["na " * 500, "x" * 3000, "日本語 " * 60, "é ü ñ\r\nß", "a\x85b\xa0c d", sentence(rng, 9000), *["same line of text here\n" * 12] * 3]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randint(1, 12))) for _ in range(40)]
    return texts


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The odd texts with columns whose names the operators use themselves."""
    rows = [(i, t, "here" if i % 3 else None, "en", 1, 2, 3, "k") for i, t in enumerate(odd_texts)]
    names = "doc_id long, text string, source string, lang string, n long, own long, first long, key string"
    return spark.createDataFrame(rows, names).repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("doc_id < 0")
