"""Tests for inbound request authentication and parsing. Secrets and bodies are synthetic, many deliberately invalid."""

import hmac
import json
from types import SimpleNamespace

import pytest

from leadloom import schemas
from leadloom.operators import signals
from leadloom.plans.dispatch import validate_webhooks
from leadloom.queries import settings
from tests.support import (
    SECRET,
    collect_by_key,
    evaluate,
    make_webhook_event,
    make_df,
    make_inbound_request,
)


def log(spark, *requests):
    return make_df(spark, schemas.INBOUND_REQUEST, requests)


@pytest.mark.parametrize(
    "secret", ["key", "k" * 64, "é" * 33], ids=["short", "one block", "longer"]
)
def test_hmac_sha256_matches_stdlib_for_arbitrary_bytes_and_key_lengths(spark, secret):
    bodies = [b"", b"\xff\x00 not text", b"x" * 1000]
    digests = evaluate(
        spark, lambda body: signals.hmac_sha256(spark, secret, body), bodies, "BINARY"
    )
    assert digests == [
        hmac.new(secret.encode(), body, "sha256").hexdigest() for body in bodies
    ]


def test_signature_requires_exact_match_unless_secret_is_empty(spark):
    valid_signature = make_inbound_request(0, b"body")["signature"]
    invalid_signatures = [
        valid_signature.upper(),
        valid_signature.removeprefix("sha256="),
        valid_signature + " ",
        " ",
    ]
    expected = {
        valid_signature: "ok",
        None: "missing_signature",
        "": "missing_signature",
    }
    expected |= dict.fromkeys(invalid_signatures, "invalid_signature")
    requests_df = log(
        spark,
        *(
            make_inbound_request(0, b"body", signature=signature)
            for signature in expected
        )
    )
    assert (
        collect_by_key(
            signals.with_signature_status(requests_df, SECRET),
            "signature",
            "signature_status",
        )
        == expected
    )
    unverified_df = signals.with_signature_status(requests_df, "")
    assert collect_by_key(
        unverified_df, "signature", "signature_status"
    ) == dict.fromkeys(expected, "ok")


def test_secret_does_not_leak_into_query_plans(spark, capsys):
    verified_df = signals.with_signature_status(
        log(spark, make_inbound_request(0, b"body")), SECRET
    )
    verified_df.collect()
    for mode in ("extended", "formatted"):
        verified_df.explain(mode)
    plans = capsys.readouterr().out.lower()
    for mask in (0, 0x36, 0x5C):
        masked_secret = bytes(byte ^ mask for byte in SECRET.encode())
        assert (
            masked_secret.hex() not in plans
            and masked_secret.decode().lower() not in plans
        )


def test_webhook_bodies_are_parsed_or_quarantined_with_first_reject_reason(
    spark, warehouse
):
    valid_cases = [
        (
            make_webhook_event(
                score=91.0, action_type=["x", "x", ""], rep=None, extra=1
            ),
            (91, ["x", "x", ""]),
        ),
        (make_webhook_event(score="007", action_type="", lead_id=""), (7, [])),
        (make_webhook_event(score=True, action_type='["a"]'), (1, ['["a"]'])),
        (make_webhook_event(score=100, action_type=[]), (100, [])),
    ]
    valid_body = json.dumps(make_webhook_event()).encode()
    valid_cases.append(
        (make_webhook_event(_seal="x") | {"_seal": "x"}, (90, ["assign"]))
    )
    valid_cases += [
        (valid_body.replace(b"90", score_literal), (100, ["assign"]))
        for score_literal in (b"1e2", b"100.000")
    ]
    invalid_cases = {
        "bad_envelope": [
            b"",
            valid_body[:-1],
            valid_body + b"x",
            b"[" + valid_body + b"]",
            valid_body.replace(b"visit", b"\xff"),
        ]
        + [
            {"event": 1, "data": {}},
            {"event": "e", "data": "{}"},
            {"event": "e", "data": None},
            {"data": {}},
        ],
        "bad_lead_id": [
            make_webhook_event(lead_id=1, score=-1),
            make_webhook_event(lead_id=None),
            {"event": "e", "data": {}},
        ],
        "bad_score": [
            make_webhook_event(score=score, rep=1)
            for score in (101, -1, 50.5, "+5", " 5", "5\n", "5.0", None, [5])
        ]
        + [valid_body.replace(b"90", b"100.00000000000000000001")],
        "bad_action_type": [
            make_webhook_event(action_type=value)
            for value in (None, 1, {}, ["a", 1], ["a", None], [["a"]])
        ],
        "bad_optional_field": [
            make_webhook_event(contact=["Ada"]),
            make_webhook_event(priority=0),
            make_webhook_event(reason=False),
        ],
    }
    cases = [(body, (None, *fields)) for body, fields in valid_cases]
    cases += [
        (body, (reason, None, None))
        for reason, bodies in invalid_cases.items()
        for body in bodies
    ]
    requests = [
        make_inbound_request(request_id, body)
        for request_id, (body, _) in enumerate(cases)
    ]

    validated_df = validate_webhooks(
        warehouse,
        log(
            spark,
            *requests * 2,
            make_inbound_request(99, make_webhook_event(), "/dispatch")
        ),
    )
    expected = {request_id: outcome for request_id, (_, outcome) in enumerate(cases)}
    assert (
        collect_by_key(
            validated_df, "request_id", "reject_reason", "score", "action_type"
        )
        == expected
    )
    quarantined = collect_by_key(
        warehouse["rejected_requests"].read(), "request_id", "body"
    )
    assert quarantined == {
        request["request_id"]: request["body"]
        for request in requests[len(valid_cases) :]
    }


def test_screen_webhooks_validates_envelope_then_signature_then_fields(spark):
    requests_df = log(
        spark,
        make_inbound_request(0, b"{", signature=None),
        make_inbound_request(1, make_webhook_event(score=-1), signature="forged"),
        make_inbound_request(2, make_webhook_event(score=-1)),
        make_inbound_request(3, make_webhook_event(action_type=[])),
        make_inbound_request(4, make_webhook_event(action_type="fax")),
    )
    statuses = [
        "bad_envelope",
        "invalid_signature",
        "bad_score",
        "skipped",
        "dispatched",
    ]
    assert collect_by_key(
        signals.screen_webhooks(requests_df, SECRET), "request_id", "status"
    ) == dict(enumerate(statuses))


def test_require_webhook_secret_raises_when_unset(monkeypatch):
    monkeypatch.delenv(settings.WEBHOOK_SECRET_ENV_VAR, raising=False)
    with pytest.raises(LookupError, match=settings.WEBHOOK_SECRET):
        settings.require_webhook_secret(SimpleNamespace(conf={}))
