"""Layout and training settings. Invalid values are rejected before any Spark job starts."""

from __future__ import annotations

import math
from dataclasses import dataclass

SHORT_SEQUENCE_POLICIES = ("drop", "pad", "keep")
PRECISIONS = ("float32", "float64")


@dataclass(frozen=True)
class Windowing:
    """Sliding window settings. Each example has `context` items and the next item as its target.

    Consecutive contexts share `overlap` items. `short` is the policy for sequences too short to
    hold a context and its target:

    - "drop": emit no example.
    - "pad": emit one right-padded example whose target is padding.
    - "keep": emit one example with all items as the context and the last item as the target.
    """

    context: int = 300
    overlap: int = 150
    short: str = "drop"

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.context:
            raise ValueError(
                f"overlap must be at least 0 and below the context length {self.context}, "
                f"got {self.overlap}"
            )
        if self.short not in SHORT_SEQUENCE_POLICIES:
            raise ValueError(
                f"short must be one of {SHORT_SEQUENCE_POLICIES}, got {self.short!r}"
            )

    @property
    def stride(self) -> int:
        return self.context - self.overlap

    @property
    def span(self) -> int:
        """Window length, including the context and its target."""
        return self.context + 1

    @property
    def min_length(self) -> int:
        """Minimum sequence length that produces an example."""
        return self.span if self.short == "drop" else 1


@dataclass(frozen=True)
class Layout:
    """Training set layout: block length, window settings and embedding dimension."""

    block_len: int = 1000
    context: int = 300
    overlap: int = 150
    dims: int = 10
    short: str = "keep"

    def __post_init__(self) -> None:
        if self.block_len < self.windowing.context:
            raise ValueError(
                f"a block of {self.block_len} tokens cannot hold a context of {self.context}"
            )
        if self.dims < 1:
            raise ValueError(f"dims must be positive, got {self.dims}")

    @property
    def windowing(self) -> Windowing:
        return Windowing(self.context, self.overlap, self.short)


# Layout presets: "standard" for regular runs and "small" for quick experiments.
PROFILES = {
    "standard": Layout(block_len=1000, context=300, overlap=150, dims=10),
    "small": Layout(block_len=10, context=3, overlap=1, dims=3),
}


@dataclass(frozen=True)
class Training:
    """Local SGD settings. Worker weights are averaged every `frequency` local steps.

    Minibatches are assigned round-robin to `workers` workers (one per core by default), so a
    larger corpus produces more averaging rounds. If `batches_per_worker` is set instead, each
    worker is assigned that many consecutive minibatches. Setting either one makes the model
    reproducible on any cluster.
    """

    epochs: int = 10
    learning_rate: float = 0.001
    frequency: int = 5
    workers: int | None = None
    batches_per_worker: int | None = None
    precision: str = "float32"
    seed: int = 0
    log_every: int = 10

    def __post_init__(self) -> None:
        for name in (
            "epochs",
            "frequency",
            "workers",
            "batches_per_worker",
            "log_every",
        ):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be positive, got {value}")
        if self.workers and self.batches_per_worker:
            raise ValueError("set workers or batches_per_worker, not both")
        if not 0 < self.learning_rate < math.inf:
            raise ValueError(
                f"learning_rate must be positive and finite, got {self.learning_rate}"
            )
        if self.precision not in PRECISIONS:
            raise ValueError(
                f"precision must be one of {PRECISIONS}, got {self.precision!r}"
            )
