"""Phrase searches against a scan of the texts."""

import os
import re

import pytest

from starloom.jobs.rental import search_films
from starloom.plans.rental import SEARCH_STOP_WORDS


def expected(films, phrases):
    split = lambda text: re.findall(r"[^\W_]+", text.lower())
    texts = {film: split(" ".join(t for t in both if t is not None)) for film, *both in films}
    out = set()
    for phrase in set(phrases):
        words = [(k, w) for k, w in enumerate(split(phrase)) if w not in SEARCH_STOP_WORDS]
        found = {}
        for film, text in texts.items() if words else ():
            spots = [b for b in range(-len(text), len(text)) if all(0 <= b + k < len(text) and text[b + k] == w for k, w in words)]
            if spots:
                found[film] = (-len(spots), spots[0] + words[0][0] + 1)
        out |= {(phrase, film, -n, at, 1 + sum(o < (n, at) for o in found.values())) for film, (n, at) in found.items()}
    return out


def test_made_up_films(spark, tmp_path):
    films = [(1, "THE RED FOX", "A red fox in the red fox den"), (2, "FOX", None), (3, "Red fox", "near a fox"), (4, "PAPER-MILL", "the paper, mill"),
             (5, "fox fox fox", "été 12")]
    phrases = ["red fox", "RED-FOX!", "fox fox", "the", "", "red the red", "fox about a red", "Été 12", "in the red", "mill the"]
    got = search_films(spark.createDataFrame(films, "film_id long, title string, description string"),
                       spark.createDataFrame([(p,) for p in phrases + phrases[:2]], "phrase string"), str(tmp_path / "terms"))
    assert {tuple(r) for r in got.collect()} == expected(films, phrases)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_titles_of_the_catalog(spark, tmp_path, tables):
    films = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], tables, "films.parquet"))
    rows = [tuple(r) for r in films.select("film_id", "title", "description").collect()]
    phrases = [r[1] for r in rows[:60]] + ["Tuba Player", "paper-mill"]
    got = search_films(films, spark.createDataFrame([(p,) for p in phrases], "phrase string"), str(tmp_path / "terms"))
    assert {tuple(r) for r in got.collect()} == expected(rows, phrases)
