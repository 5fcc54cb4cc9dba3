"""Word-by-word pure Python reference implementation of the scoring rules, with exact arithmetic."""

import math
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby
from statistics import fmean

from tests.odd_tables import LEXICON, MODIFIERS, WEIGHTS


def split_words(text: str) -> list[str]:
    runs = groupby(text, key=lambda character: character.isalpha() or character == "'")
    return ["".join(run) for is_word, run in runs if is_word]


def _preceding_modifier_kinds(words: list[str], index: int) -> list[str | None]:
    """Return the modifier kinds of the three words before `index`, nearest first."""
    return [
        MODIFIERS.get(words[index - lag]) if lag <= index else None for lag in (1, 2, 3)
    ]


def _classifier_score(words: list[str]) -> float:
    margin = 0.25 + sum(WEIGHTS.get(word, 0) for word in words)
    return math.copysign(1 / (1 + math.exp(-abs(margin))), margin)


def _polarity(words: list[str]) -> tuple[float, float]:
    word_scores = []
    for index, word in enumerate(words):
        _, polarity, subjectivity = LEXICON.get(word, (None, None, None))
        if polarity is not None and subjectivity is not None:
            modifiers = _preceding_modifier_kinds(words, index)
            boost = 1.3 if modifiers[0] == "booster" else 1
            polarity *= boost * (-0.5 if "negator" in modifiers[:2] else 1)
            word_scores.append(
                (max(-1, min(1, polarity)), min(1, subjectivity * boost))
            )
    return tuple(map(fmean, zip(*word_scores))) if word_scores else (0.0, 0.0)


def _valences(text: str, raw_words: list[str]) -> list[Decimal]:
    words = [word.lower() for word in raw_words]
    contrast_index = next(
        (i for i, word in enumerate(words) if MODIFIERS.get(word) == "contrast"), None
    )
    has_lowercase = any(map(str.islower, text))
    valences = []
    for index, word in enumerate(words):
        valence = Decimal(str(LEXICON.get(word, [0])[0] or 0))
        if not valence:
            continue
        modifiers = _preceding_modifier_kinds(words, index)
        boosts = [
            b
            for b, kind in zip(["0.293", "0.27835", "0.2637"], modifiers)
            if kind == "booster"
        ]
        if has_lowercase and not any(map(str.islower, raw_words[index])):
            boosts.append("0.733")
        valence += sum(map(Decimal, boosts), Decimal(0)).copy_sign(valence)
        if "negator" in modifiers:
            valence *= Decimal("-0.74")
        if contrast_index is not None and index != contrast_index:
            valence *= Decimal("0.5" if index < contrast_index else "1.5")
        valences.append(valence)
    return valences


def _round_half_up(value: Decimal, precision: str) -> float:
    return float(value.quantize(Decimal(precision), ROUND_HALF_UP))


def _valence(text: str, raw_words: list[str]) -> tuple[float, ...]:
    valences = _valences(text, raw_words)
    if not valences:
        return 0.0, 0.0, 1.0, 0.0
    emphasis = Decimal("0.292") * min(text.count("!"), 4)
    total = sum(valences)
    total += emphasis * total.compare(0)
    pos = sum(v + 1 for v in valences if v > 0)
    neg = sum(1 - v for v in valences if v < 0)
    neutral_count = len(raw_words) - len(valences)
    weights = pos + emphasis * (pos > neg), neg + emphasis * (neg > pos), neutral_count
    proportions = [_round_half_up(weight / sum(weights), "0.001") for weight in weights]
    return *proportions, _round_half_up(total / (total * total + 15).sqrt(), "0.0001")


def reference_scores(text: str) -> tuple[float, ...]:
    """Compute the seven sentiment metrics for a text."""
    raw_words = split_words(text)
    words = [word.lower() for word in raw_words]
    return _classifier_score(words), *_polarity(words), *_valence(text, raw_words)
