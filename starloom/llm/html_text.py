"""Main text of web pages, chosen by a recurrent network that reads a page's blocks in order.

A bidirectional LSTM sees each block's tag path and hashed words together with everything before
and after it, so a short line between paragraphs and the same line in a menu can be told apart.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.html_blocks import Block, blocks
from starloom.llm.html_layouts import MAIN, made_up_page

PATHS, WORDS, HIDDEN = 192, 32, 16
WIDTH = 2 * PATHS + WORDS + 5
_spots: dict[str, int] = {}


def _spot(word: str) -> int:
    if word not in _spots:
        if len(_spots) > 100_000:
            _spots.clear()
        _spots[word] = zlib.crc32(word.encode()) % PATHS
    return _spots[word]


def block_vectors(page: list[Block]) -> np.ndarray:
    """A row for each block: its whole tag path, its last tags, its words, and a few measures."""
    out = np.zeros((len(page), WIDTH), np.float32)
    known: dict[tuple[str, ...], np.ndarray] = {}
    for row, block in zip(out, page):
        if block.path not in known:
            vector = known[block.path] = np.zeros(2 * PATHS, np.float32)
            for word in block.path:
                vector[_spot(word)] = 1
            for word in block.path[-2:]:
                vector[PATHS + _spot(word)] = 1
        row[:2 * PATHS] = known[block.path]
    raw = [b.text.encode() for b in page]
    data, bounds = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
    starts, ends, texts = arrays.word_spans(data, bounds)
    count = np.diff(texts)
    owner = np.repeat(np.arange(len(page)), count)
    spots = owner * WORDS + (arrays.word_hashes(data, starts, ends) >> np.uint64(40)).astype(np.int64) % WORDS
    words = np.bincount(spots, minlength=len(page) * WORDS).reshape(len(page), WORDS)
    out[:, 2 * PATHS:-5] = words / np.maximum(1, count)[:, None]
    stops = np.bincount(np.searchsorted(bounds, np.flatnonzero(np.isin(data, (33, 46, 63))), "right") - 1, minlength=len(page))
    out[:, -5:] = np.stack([np.log1p(count) / 4, [b.linked for b in page], stops / np.maximum(1, count),
                            np.minimum(count, 3) / 3, np.ones(len(page))], 1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class BlockLabeller:
    """Weights of both directions (``x``: input, ``h``: state) and of the output layer."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def new(seed: int) -> "BlockLabeller":
        rng = np.random.default_rng(seed)
        make = lambda a, b, scale: (rng.standard_normal((a, b)) * scale).astype(np.float32)
        weights = {f"{k}{d}": make(WIDTH if k == "x" else HIDDEN, 4 * HIDDEN, 0.15) for d in "fb" for k in "xh"}
        return BlockLabeller(weights | {"o": make(2 * HIDDEN + 1, 1, 0.3)})

    def _read(self, x: np.ndarray, live: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States over time for padded pages ``x[time, page]``; padding leaves the state as it was."""
        gates = (x.reshape(-1, WIDTH) @ self.weights["x" + way]).reshape(*x.shape[:2], -1)
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        out, kept = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            z = gates[t] + h @ self.weights["h" + way]
            ifo, g = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = ifo[:, :HIDDEN], ifo[:, HIDDEN:2 * HIDDEN], ifo[:, 2 * HIDDEN:]
            new = f * c + i * g
            tanh, m = np.tanh(new), live[t][:, None]
            kept.append((t, h, c, i, f, o, g, tanh, m))
            h, c = m * o * tanh + (1 - m) * h, m * new + (1 - m) * c
            out[t] = h
        return out, kept

    def _forward(self, x: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        (forth, a), (back, b) = self._read(x, live, "f"), self._read(x, live, "b")
        both = np.concatenate([forth, back, np.ones((*x.shape[:2], 1), np.float32)], 2)
        return _sigmoid((both @ self.weights["o"])[..., 0]), both, a, b

    def gradients(self, x: np.ndarray, live: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss over live blocks."""
        p, both, *kept = self._forward(x, live)
        error = ((p - label) * live / live.sum())[..., None].astype(np.float32)
        slopes = {"o": np.einsum("tbi,tbj->ij", both, error)}
        into = error @ self.weights["o"].T
        for way, steps, part in (("f", kept[0], into[..., :HIDDEN]), ("b", kept[1], into[..., HIDDEN:2 * HIDDEN])):
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            dz, wh = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), self.weights["h" + way]
            slope = np.zeros_like(wh)
            for t, h, c, i, f, o, g, tanh, m in reversed(steps):
                dh = dh + part[t]
                inner = m * dh * o * (1 - tanh**2) + m * dc
                dz[t] = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), m * dh * tanh * o * (1 - o), inner * i * (1 - g**2)], 1)
                slope += h.T @ dz[t]
                dh, dc = dz[t] @ wh.T + (1 - m) * dh, inner * f + (1 - m) * dc
            slopes["h" + way] = slope
            slopes["x" + way] = x.reshape(-1, WIDTH).T @ dz.reshape(-1, 4 * HIDDEN)
        return slopes

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Chance of being main text for every block of every page."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = [k for k in sorted(range(len(pages)), key=lambda k: len(pages[k])) if len(pages[k])]
        while order:
            size = max(1, min(64, 8_000 // len(pages[order[-1]])))
            some, order = order[-size:], order[:-size]
            p = self._forward(*padded([pages[k] for k in some]))[0]
            for column, k in enumerate(some):
                out[k] = p[:len(pages[k]), column]
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), WIDTH), np.float32)
    live = np.zeros(x.shape[:2], np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k], live[:len(page), k] = page, 1
    return x, live


def fit_labeller(pages: int = 3_000, turns: int = 4, seed: int = 1) -> BlockLabeller:
    """Train on ``pages`` made-up pages, read ``turns`` times, with Adam."""
    rng = random.Random(seed)
    examples = []
    for _ in range(pages):
        page = blocks(made_up_page(rng))
        label = np.array([MAIN in b.text for b in page], np.float32)
        examples.append((block_vectors([Block(b.text.replace(MAIN, ""), b.path, b.linked) for b in page]), label))
    model = BlockLabeller.new(seed)
    mean, square = ({k: np.zeros_like(w) for k, w in model.weights.items()} for _ in range(2))
    step, total = 0, turns * (pages // 32)
    for _ in range(turns):
        rng.shuffle(examples)
        for k in range(0, pages - 31, 32):
            some = examples[k:k + 32]
            x, live = padded([e[0] for e in some])
            label = np.zeros_like(live)
            for column, e in enumerate(some):
                label[:len(e[1]), column] = e[1]
            step += 1
            rate = 0.02 * (1 - step / (total + 1))
            for name, slope in model.gradients(x, live, label).items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope**2 - square[name])
                model.weights[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)
    return model


def main_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """``(page_id, text)``: the article of every page, without what surrounds it.

    Blocks chosen are joined in page order by one space. NULL, empty and text-free pages give ''.
    """
    arrays.small_batches(pages.sparkSession, 200)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(page or "") for page in batch.column(1).to_pylist()]
            chances = model.predict([block_vectors(page) if page else np.zeros((0, WIDTH), np.float32) for page in found])
            texts = [" ".join(b.text for b, p in zip(page, chance) if p >= 0.5) for page, chance in zip(found, chances)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.select(F.col("page_id").cast("long"), "html").mapInArrow(read, "page_id long, text string")
