"""Start the sentiment service: ``python -m moodcast settings.json``."""

from __future__ import annotations

import sys

from moodcast.plans.schedule import load_settings, run_service
from moodcast.session import build_session

if __name__ == "__main__":
    if len(sys.argv) != 2:
        sys.exit(__doc__)
    run_service(build_session(), load_settings(sys.argv[1]))
