from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def sample(data_root: Path) -> str:
    """Return the path to the 1,000-document sample corpus."""
    return str(data_root / "sf0.01")
