import random

import pytest

# Invented prose: syllables joined at random, no real text.
SYLLABLES = "ka lo mi ren tu sa vo del pri an es to ur bin fa gol".split()


@pytest.fixture()
def prose():
    draw = random.Random(4)

    def text(n_words: int) -> str:
        return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n_words))

    return text
