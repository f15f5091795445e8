"""Sequential reference implementation of customer identity resolution."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass
class SequentialRegistry:
    """Registry whose ``entries`` map ``("nif", 5)`` or ``("email", "a")`` to a surrogate key."""

    entries: dict[tuple[str, object], int] = field(default_factory=dict)
    counter: int = 0

    def resolve(
        self, nif: int | None, email: str | None, always_learn: bool
    ) -> tuple[int, str]:
        match_keys = [
            key for key in (("nif", nif), ("email", email)) if key[1] is not None
        ]
        matches = (
            (self.entries[key], key[0]) for key in match_keys if key in self.entries
        )
        sk, match_type = next(matches, (self.counter + 1, "new"))
        self.counter += match_type == "new"
        if always_learn or match_type == "new":
            self.entries |= dict.fromkeys(match_keys, sk)
        return sk, match_type
