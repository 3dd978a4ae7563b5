"""Business rule and feed storage settings, loaded from TOML profiles."""

import math
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path

PROFILES_DIR = files("pacemark") / "profiles"
FEED_FORMATS = ("parquet", "json")


@dataclass(frozen=True)
class Settings:
    """Per-deployment configuration; ``profiles/default.toml`` documents each value."""

    grace_days: int = 30
    daily_cap: int = 8
    person_type: str = "person"
    activity_type: str = "steps"
    feed_format: str = "parquet"
    strict: bool = False
    idle_seconds: float = math.inf
    audit: bool = False
    kafka: Mapping[str, str] = field(default_factory=dict)
    spark: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.grace_days < 0:
            raise ValueError(f"grace_days must not be negative, got {self.grace_days}")
        if not self.idle_seconds >= 0:
            raise ValueError(
                f"idle_seconds must not be negative, got {self.idle_seconds}"
            )
        if self.feed_format not in FEED_FORMATS:
            raise ValueError(
                f"feed_format must be one of {FEED_FORMATS}, got {self.feed_format!r}"
            )


DEFAULT_SETTINGS = Settings()


def load_settings(profile: str | None = None) -> Settings:
    """Load the default profile and apply overrides from ``profile``, a bundled profile name or ``.toml`` path."""
    values = _read_profile(PROFILES_DIR / "default.toml")
    if profile is not None:
        path = (
            Path(profile)
            if profile.endswith(".toml")
            else PROFILES_DIR / f"{profile}.toml"
        )
        for name, value in _read_profile(path).items():
            values[name] = (
                {**values.get(name, {}), **value} if isinstance(value, dict) else value
            )
    return Settings(**values)


def _read_profile(path: Traversable) -> dict:
    values = tomllib.loads(path.read_text(encoding="utf-8"))
    unknown_keys = sorted(set(values) - {setting.name for setting in fields(Settings)})
    if unknown_keys:
        raise ValueError(f"{path} has unknown settings: {', '.join(unknown_keys)}")
    return values
