"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A passage is encoded as ``h = tanh(shape @ encoder + mean word embedding + encoder_bias)``. Its
attention is the softmax, over its text, of ``(tanh(h @ content) * sigmoid(h @ gate)) @ focus``.
The text's score is a logistic function of the attention-weighted sum of its ``h``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from backtrail.llm.passages import WORD_BUCKETS, Bags

Weights = dict[str, np.ndarray]

_HIDDEN_DIM = 16
_ATTENTION_DIM = 8
_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-5


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


@dataclass(frozen=True)
class ForwardPass:
    """Network activations. ``pooled`` and ``scores`` are per text; the rest are per passage."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def forward(weights: Weights, bags: Bags) -> ForwardPass:
    non_empty = np.flatnonzero(bags.words)
    buckets = bags.buckets.astype(np.intp)
    word_offsets = _start_offsets(bags.words)[non_empty]
    bag_offsets = _start_offsets(bags.passages)
    mean_embedding = np.zeros((len(bags.words), _HIDDEN_DIM))
    for dim, values in enumerate(weights["words"]):
        mean_embedding[non_empty, dim] = (
            np.add.reduceat(values[buckets], word_offsets) / bags.words[non_empty]
        )
    encoded = np.tanh(
        bags.shapes @ weights["encoder"] + mean_embedding + weights["encoder_bias"]
    )

    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    attn_logits = (content * gate) @ weights["focus"]
    attention = np.exp(
        attn_logits
        - np.repeat(np.maximum.reduceat(attn_logits, bag_offsets), bags.passages)
    )
    attention /= np.repeat(np.add.reduceat(attention, bag_offsets), bags.passages)
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_offsets)
    scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return ForwardPass(encoded, content, gate, attention, pooled, scores)


def compute_gradients(weights: Weights, bags: Bags, targets: np.ndarray) -> Weights:
    """Backpropagate the mean log loss. Each ``d_x`` is its gradient with respect to ``x``."""
    activations = forward(weights, bags)
    d_logit = (activations.scores - targets) / len(targets)
    bag_idx = np.repeat(np.arange(len(targets)), bags.passages)
    d_encoded = np.outer(d_logit[bag_idx] * activations.attention, weights["output"])
    d_attn_logits = (
        d_encoded * (activations.encoded - activations.pooled[bag_idx])
    ).sum(axis=1)
    d_gated = np.outer(d_attn_logits, weights["focus"])
    d_content = d_gated * activations.gate * (1 - activations.content**2)
    d_gate = d_gated * activations.content * activations.gate * (1 - activations.gate)
    d_encoded += d_content @ weights["content"].T + d_gate @ weights["gate"].T
    d_input = d_encoded * (1 - activations.encoded**2)
    d_embedding = d_input.T / np.maximum(bags.words, 1)
    buckets = bags.buckets.astype(np.intp)
    return {
        "words": np.stack(
            [
                np.bincount(buckets, np.repeat(grad, bags.words), WORD_BUCKETS)
                for grad in d_embedding
            ]
        ),
        "encoder": bags.shapes.T @ d_input,
        "encoder_bias": d_input.sum(axis=0),
        "content": activations.encoded.T @ d_content,
        "gate": activations.encoded.T @ d_gate,
        "focus": (activations.content * activations.gate).T @ d_attn_logits,
        "output": activations.pooled.T @ d_logit,
        "output_bias": d_logit.sum(keepdims=True),
    }


def init_weights(shape_dim: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights so that every text scores 0.5."""
    return {
        "words": np.zeros((_HIDDEN_DIM, WORD_BUCKETS)),
        "encoder": rng.normal(0, shape_dim**-0.5, (shape_dim, _HIDDEN_DIM)),
        "encoder_bias": np.zeros(_HIDDEN_DIM),
        "content": rng.normal(0, _HIDDEN_DIM**-0.5, (_HIDDEN_DIM, _ATTENTION_DIM)),
        "gate": rng.normal(0, _HIDDEN_DIM**-0.5, (_HIDDEN_DIM, _ATTENTION_DIM)),
        "focus": rng.normal(0, _ATTENTION_DIM**-0.5, _ATTENTION_DIM),
        "output": np.zeros(_HIDDEN_DIM),
        "output_bias": np.zeros(1),
    }


def fit(
    weights: Weights,
    text_bags: list[Bags],
    targets: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> Weights:
    """Train with Adam on random mini-batches, decaying the learning rate linearly to zero."""
    weights = {name: values.copy() for name, values in weights.items()}
    first_moment = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moment = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        batch = rng.integers(len(text_bags), size=_BATCH_SIZE)
        grads = compute_gradients(
            weights, Bags.join([text_bags[i] for i in batch]), targets[batch]
        )
        bias_correction = np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        step_size = _LEARNING_RATE * (1 - (step - 1) / steps) * bias_correction
        for name, grad in grads.items():
            grad = grad + _WEIGHT_DECAY * weights[name]
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.001 * (grad**2 - second_moment[name])
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights
