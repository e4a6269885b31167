"""Training the language model takes little memory, as it runs beside the rest of an application."""

import random
import tracemalloc

from geoevents.llm.language import Training, fit


def test_training_memory_does_not_hold_every_subword_of_every_text():
    rng = random.Random(3)
    # Made-up words of two made-up languages.
    texts = [" ".join("".join(rng.choices(letters, k=6)) for _ in range(60)) for letters in ("abcdefgh", "mnopqrst") for _ in range(300)]
    tracemalloc.start()
    model = fit(texts, ["a"] * 300 + ["m"] * 300, Training(epochs=2))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert model.languages == ["a", "m"]
    assert peak < 80e6
