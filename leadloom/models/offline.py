"""Deterministic stubs of the three language models, the chat service and the CRM, for offline dry runs.

The model stubs count keywords and echo fields from the prompt. They exercise the data flow but do not
approximate real model output. The chat stub simulates several failure modes in the first minutes of every hour.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection

from leadloom.functions.scales import HIGH_ROUTE, MEDIUM_ROUTE, Route
from leadloom.models.language import LanguageModel
from leadloom.models.services import Service

BUYING_SIGNALS = ("budget", "deadline", "demo", "sign", "terms", "seats", "trial")
OBJECTIONS = (
    "expensive",
    "comparing",
    "frustrated",
    "sceptical",
    "worried",
    "not joined",
    "check back",
)

# The minute of an alert's timestamp determines whether the chat stub is unreachable or returns a non-200 status.
UNREACHABLE_MINUTES = (0, 1)
STATUS_CODE_BY_MINUTE = {2: 500, 3: 500, 4: 500, 5: 204}


def _extract_field(prompt: str, label: str) -> str:
    return re.search(f"^ *{label}: ?(.*)$", prompt, re.MULTILINE)[1]


def _find_signals_and_objections(
    prompt: str, start_marker: str
) -> tuple[list[str], list[str]]:
    text = prompt[prompt.index(start_marker) :].lower()
    return [phrase for phrase in BUYING_SIGNALS if phrase in text], [
        phrase for phrase in OBJECTIONS if phrase in text
    ]


def _judge_reply(prompt: str) -> str:
    signals, objections = _find_signals_and_objections(prompt, "Lead ID:")
    score = 45 + 12 * len(signals) - 15 * len(objections)
    reasoning = f"The record shows {len(signals)} buying signals and {len(objections)} objections."
    return json.dumps({"score": score, "reasoning": reasoning, "top_signals": signals})


def _analyst_reply(prompt: str) -> str:
    signals, objections = _find_signals_and_objections(prompt, "Notes:")
    return (
        f"Lead {_extract_field(prompt, 'Lead ID')} has a score of {_extract_field(prompt, 'Score')}. "
        f"Buying signals on record are {', '.join(signals) or 'absent'}. "
        f"Objections on record are {', '.join(objections) or 'absent'}."
    )


def _strategist_reply(prompt: str) -> str:
    signals, objections = _find_signals_and_objections(prompt, "Summary:")
    route = Route(*_extract_field(prompt, "Route by the rules").split(" / "))
    reason = "The summary supports the route."
    if route == HIGH_ROUTE and len(objections) > len(signals) + 1:
        route = MEDIUM_ROUTE
        reason = "Objections in the summary outweigh its buying signals."
    return json.dumps({**route._asdict(), "reason": reason})


def _chat_status_code(payload: str) -> int:
    footer = json.loads(payload)["blocks"][-1]["elements"][0]["text"]
    minute = int(re.search(r":(\d\d) UTC", footer)[1])
    if minute in UNREACHABLE_MINUTES:
        raise ConnectionError("the chat service cannot be reached")
    return STATUS_CODE_BY_MINUTE.get(minute, 200)


JUDGE = LanguageModel("offline-judge", lambda: _judge_reply)
ANALYST = LanguageModel("offline-analyst", lambda: _analyst_reply)
STRATEGIST = LanguageModel("offline-strategist", lambda: _strategist_reply)
CHAT = Service("offline-chat", lambda: _chat_status_code)


def crm(owners: Collection[str]) -> Service:
    """Create a CRM stub that accepts a record only if its owner is in `owners`."""
    known_owners = frozenset(owners)

    def post(message: str) -> str:
        if json.loads(message)["properties"]["hubspot_owner_id"] not in known_owners:
            raise LookupError("unknown owner")
        return "accepted"

    return Service("offline-crm", lambda: post)
