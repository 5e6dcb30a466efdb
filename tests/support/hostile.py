"""Small synthetic tables that cover the platform's edge cases.

Keys are skewed: one card, customer and merchant each account for a third of the rows. Timestamps are sampled from a
short list, so ties are common. The data includes orphaned foreign keys, invalid codes, amounts exactly at their
limits, and malformed payloads.
"""

import json
import random
from datetime import date, datetime, timedelta

from cardmill.model import codes
from cardmill.model import tables as t
from cardmill.model.declarations import TIMESTAMP, Field
from cardmill.model.feeds import PAYMENT_REQUESTS, ROW_CHANGES, SERVICE_REQUESTS
from tests.support.rows import row

MALFORMED_PAYLOADS = (
    None,
    "",
    "null",
    "[]",
    "[{}]",
    '"text"',
    "17",
    '{"status": "ACT',
    "{} trailing",
    "{}{}",
    "{},{}",
    "{}]",
    "{'status': 'ACTIVE'}",
    '{"credit_score": NaN}',
    '{"status": "ACTIVE",}',
)
JSON_LISTS = (
    *['["CREDIT","DEBIT","PREPAID","VISA","ELO"]'] * 6,
    '["CREDIT", null, "VISA"]',
    '["credit","visa"]',
    "[]",
    "CREDIT,VISA",
    '["CREDIT","VISA"] x',
    '"CREDIT"',
    '{"CREDIT": "VISA"}',
)
STATUSES = (
    *["ACTIVE"] * 8,
    "BLOCKED_TEMPORARY",
    "BLOCKED_FRAUD",
    *codes.CARD_STATUSES,
    "active",
)
AMOUNTS = (0, -40, 0.01, 10, 40, 40, 100, 100, 100.01, 150, 150.01, 333.33)
SECONDS = (
    0,
    0,
    60,
    120,
    180.000001,
    300,
    420,
    600,
    900.000001,
    3600,
    86100,
    86399.999999,
)


class _AdversarialDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, common_value, *rare_values):
        return common_value if self.random.random() < 0.9 else self.pick(*rare_values)

    def key(self, prefix: str, count: int) -> str:
        """Return hot key 0 a third of the time; otherwise sample from ``count`` keys plus two out-of-range keys."""
        return f"{prefix}{0 if self.random.random() < 1 / 3 else self.random.randrange(count + 2)}"

    def time(self, start: datetime, *day_offsets: int) -> datetime:
        return start + timedelta(
            days=self.pick(*day_offsets), seconds=self.pick(*SECONDS)
        )

    def ledger_time(self) -> datetime:
        return self.time(
            datetime(2023, 9, 1), 0, 29, 30, 60, 65, 91, 94, 122, 123, 136, 136
        )

    def feed_time(self) -> datetime:
        return self.time(datetime(2024, 1, 15), 0, 0, 1, 2, 3, 7, 8, 9, 14)

    def flags(self, *names: str, nullable: bool = False) -> dict:
        return {
            name: self.pick(True, False, None if nullable else False) for name in names
        }

    def address(self) -> dict | None:
        address = row(
            t.ADDRESSES,
            self.mostly(f"ad{self.random.randrange(300)}", None),
            address_type=self.mostly("BILLING", "billing", None),
            street=self.mostly(
                self.pick("Rua É", " rua é ", "RUA E", "Via B", "Via C", "Via D"),
                None,
                " ",
            ),
            number=self.pick("1a", "1A ", *"23456"),
            zip_code=self.mostly(self.pick("01-2", "012", "9"), "-", None),
            **self.flags("is_primary", "is_billing", nullable=True),
        )
        return self.mostly(address, None)

    def asset(self) -> dict | None:
        asset = row(
            t.ASSETS,
            self.mostly(f"as{self.random.randrange(40)}", None),
            dpi=self.mostly(300, 299, None),
            color_profile=self.mostly("CMYK", "sRGB", "cmyk", None),
            is_print_ready=self.mostly(True, False, None),
        )
        return self.mostly(asset, None)

    def several(self, factory, max_count: int) -> list | None:
        return self.mostly(
            [factory() for _ in range(self.random.randint(0, max_count))], None
        )

    def customer(self, n: int) -> dict:
        digits = f"5550{self.random.randrange(40):04}"
        return row(
            t.CUSTOMERS,
            f"u{n}",
            first_name=self.pick("Ana", " Zoë "),
            email=f"mail{n % 28}@example.test",
            taxpayer_id=f"tax{n}",
            phone=self.pick(
                digits, f"({digits[:3]}) {digits[3:]}", "555-0100", "n/a", None
            ),
            income_range=self.pick(*codes.MIN_INCOME_BY_RANGE, "3k_5k", None),
            credit_score=self.pick(None, -1, 0, 499, 500, 749, 750, 1000, 1001),
            kyc_status=self.mostly("APPROVED", "PENDING") if n else "APPROVED",
            status=self.mostly("ACTIVE", "ACTIVE "),
            onboarded_at=self.pick(datetime(2020, 5, 1), datetime(2023, 1, 1)),
            addresses=self.several(self.address, 2),
        )

    def card(self, n: int) -> dict:
        return row(
            t.CARDS,
            f"c{n}",
            customer_id=self.key("u", 30),
            card_type_id=self.random.randint(1, 7) if n else 1,
            masked_pan=self.pick("4000 **** **** 0002", "12", "**** 😀1 "),
            status={0: "ACTIVE", 2: "BLOCKED_FRAUD"}.get(n) or self.pick(*STATUSES),
            expiry_month=self.mostly(self.pick(1, 2, 3, 11), 0, 13),
            expiry_year=self.pick(2023, 2024, 2030, 2030, 27),
            card_format=self.pick(*codes.CARD_FORMATS),
            activated_at=self.pick(None, datetime(2022, 1, 1)),
            last_used_at=self.pick(None, self.ledger_time()),
            cancellation_reason=self.pick(None, "earlier"),
            issued_at=self.pick(
                datetime(2020, 2, 29), datetime(2023, 1, 31), datetime(2024, 1, 10)
            ),
            **self.flags("is_contactless", "is_online_enabled", "is_international"),
        )

    def account(self, n: int) -> dict:
        limit = self.pick(0, 500, 500, 2000, -1) if n else 2500
        return row(
            t.ACCOUNTS,
            f"c{n}",
            account_id=f"a{n}",
            currency=self.mostly("BRL", "USD"),
            credit_limit=limit,
            available_balance=limit - self.pick(0, 100, 100, 600, -10),
            balance=self.pick(0, 60, 100),
            pending_amount=self.pick(0, 0, 40, 400, -5),
            statement_balance=self.pick(0, 10, 200),
            minimum_payment=self.pick(0, 30),
            last_statement_date=self.pick(None, date(2023, 12, 1), date(2024, 1, 2)),
            due_date=self.pick(
                None,
                *[
                    date(2024, 1, 15) - timedelta(days)
                    for days in (0, 1, 30, 31, 90, 91)
                ],
            ),
            last_payment_date=self.pick(None, self.ledger_time()),
            last_payment_amount=self.pick(None, 10, 30),
        )

    def limits(self, n: int) -> dict:
        return row(
            t.LIMITS,
            f"c{n}",
            limit_id=f"l{n}",
            single_transaction_limit=self.mostly(150, 900),
            daily_purchase_limit=self.pick(200, 500),
            monthly_purchase_limit=self.mostly(600, 100, -1),
            daily_withdrawal_limit=100,
            monthly_withdrawal_limit=self.mostly(150, 0),
            online_transaction_limit=100,
            contactless_limit=100,
            international_daily_limit=140,
            is_temporary=self.pick(True, False),
            temporary_until=self.pick(None, datetime(2024, 2, 1), datetime(2024, 2, 2)),
        )

    def move(self, n: int) -> dict:
        return row(
            t.STATUS_HISTORY,
            n,
            card_id=self.key("c", 30),
            previous_status=self.pick("N/A", "ACTIVE", "LOST"),
            new_status=self.pick(
                "ACTIVE", "ACTIVE", "PENDING_ACTIVATION", "BLOCKED_FRAUD", "LOST"
            ),
            initiated_by=self.mostly("SUPPORT", "ROBOT"),
            operator_id=self.pick(None, "op"),
            channel=self.mostly(None, "NONE", "APP"),
            changed_at=self.mostly(
                self.ledger_time(), datetime(2017, 3, 12, 2, 30), datetime(2024, 2, 1)
            ),
        )

    def payment(self) -> dict:
        return {
            "amount": self.pick(*AMOUNTS),
            "transaction_type": self.pick(
                *["PURCHASE"] * 12, "REFUND", *codes.TRANSACTION_TYPES, "purchase"
            ),
            "status": self.pick(
                *["AUTHORIZED", "POSTED"] * 3,
                "DISPUTED",
                *codes.TRANSACTION_STATUSES,
                "posted",
            ),
            "merchant_id": self.mostly(self.key("m", 3), None),
            "merchant_name": self.mostly(
                self.pick("Padaria Sol", "PADARIA SOL", "Posto Lua"), None, "w" * 256
            ),
            "merchant_category_code": self.pick("5411", "5411", "5812", "NONE", None),
            "authorization_code": self.mostly(self.key("k", 3), None),
            "installments": self.mostly(self.pick(1, 1, 3, 24), 0, 25),
        }

    def transaction(self, n: int) -> dict:
        card_id = self.key("c", 20)
        authorized_at = self.ledger_time()
        return row(
            t.TRANSACTIONS,
            f"t{n}",
            card_id=self.mostly(card_id, card_id, "c77"),
            account_id=self.mostly(f"a{card_id[1:]}", "a25", "a99"),
            authorized_at=authorized_at,
            created_at=authorized_at + timedelta(days=self.mostly(0, 45)),
            billing_currency=self.mostly("BRL", "USD"),
            original_amount=self.pick(None, 20, -8.01),
            original_currency=self.pick(None, "EUR"),
            exchange_rate=self.pick(None, 5, 5.00025, 0.5),
            decline_reason=self.pick(None, "UNSTATED", "FUNDS"),
            **self.payment(),
            **self.flags("is_online", "is_international", "is_contactless"),
        )

    def patterned_transactions(self) -> list[dict]:
        """Generate subscriptions with borderline monthly intervals, and two bursts of declines.

        Late-arriving posted rows dilute the decline rate of one burst to below 50%.
        """
        start = datetime(2023, 9, 3)
        common = {"account_id": "a1", "card_id": "c1", "amount": 9}
        charges = [
            (f"sub{gap}", start + timedelta(gap * i), 0, "POSTED")
            for gap in (26, 27, 34)
            for i in (0, 1, 1, 2)
        ]
        for merchant, late_count in (("tested", 5), ("diluted", 6)):
            charges += [(merchant, start, 0, "DECLINED")] * 5 + [
                (merchant, start, 130, "POSTED")
            ] * late_count
        return [
            row(
                t.TRANSACTIONS,
                f"p{n}",
                merchant_id=merchant,
                authorized_at=ts,
                created_at=ts + timedelta(delay_days),
                status=status,
                **common,
            )
            for n, (merchant, ts, delay_days, status) in enumerate(charges)
        ]

    def template(self, n: int) -> dict:
        return row(
            t.TEMPLATES,
            f"p{n}",
            template_name=f"name{n % 9}",
            is_active=self.mostly(True, False),
            category=self.pick("ART", "NATURE", "art", None),
            compatible_product_classes=self.pick(*JSON_LISTS),
            compatible_networks=self.pick(*JSON_LISTS),
            assets=self.several(self.asset, 3),
        )

    def design(self, n: int) -> dict:
        return row(
            t.DESIGNS,
            f"d{n}",
            card_id=self.key("c", 30),
            template_id=self.key("p", 12),
            is_current=self.pick(True, True, False),
            approval_status=self.mostly("APPROVED", "PENDING", "approved"),
            assigned_at=self.ledger_time(),
            replaced_at=self.pick(None, datetime(2023, 12, 1)),
            custom_name_text=self.pick(None, "", "ANA"),
        )

    def payment_request(self, n: int) -> dict:
        arguments = self.payment() | {
            "card_id": self.key("c", 30),
            "status": self.pick(None, self.payment()["status"]),
        }
        arguments |= self.flags("is_online", "is_international", "is_contactless")
        arguments_with_nulls = {
            name: self.mostly(value, value, None) for name, value in arguments.items()
        }
        return row(
            PAYMENT_REQUESTS, n, requested_at=self.feed_time(), **arguments_with_nulls
        )

    def service_request(self, n: int) -> dict:
        card_id = self.key("c", 30)
        # Restrict the hot card to reversible statuses so that its transitions keep being applied.
        statuses = (
            ("ACTIVE", "BLOCKED_TEMPORARY") if card_id == "c0" else (*STATUSES, None)
        )
        arguments = {
            "card_id": card_id,
            "customer_id": self.key("u", 30),
            "card_type_id": self.random.randint(1, 7),
            "card_holder_name": self.mostly(" ANA ", "n" * 101),
            "masked_pan": "4000 **** **** 0002",
            "expiry_month": self.mostly(12, 13),
            "expiry_year": self.mostly(2020, 2019),
            "card_format": self.mostly("BOTH", "both"),
            "credit_limit": self.mostly(500, -1),
            "initial_balance": 25,
            "issued_by": self.pick(None, "desk"),
            "template_id": self.key("p", 12),
            "new_status": self.pick(*statuses),
            "block_type": self.pick(
                "TEMPORARY", "TEMPORARY", "temporary" if card_id == "c0" else "FRAUD"
            ),
            "reason": self.mostly(self.pick(None, "why"), "r" * 256),
            "channel": self.mostly(None, "WEB", "FAX"),
            "initiated_by": self.pick(None, "CUSTOMER", "SUPPORT"),
            "monogram": self.mostly("😀😀", "abc"),
        }
        arguments_with_nulls = {
            name: self.mostly(value, value, value, None)
            for name, value in arguments.items()
        }
        kind = self.mostly(
            self.pick("ISSUE", "STATUS", "STATUS", "BLOCK", "DESIGN"),
            "issue",
            "PIN_RESET",
        )
        return row(
            SERVICE_REQUESTS,
            n,
            requested_at=self.feed_time(),
            request_kind=kind,
            **arguments_with_nulls,
        )

    def json_value(self, field: Field) -> str:
        if field.type == "boolean":
            good = ["true", "true", "false"]
            bad = ['"true"', "1"]
        elif field.type == "date":
            good = ['"1990-02-28"']
            bad = ['"1990-02-30"', '"1990-2-3"', '"1990-02-28T00:00:00"']
        elif field.type == TIMESTAMP:
            good = ['"2024-01-20T10:00:00"', '"2024-03-10T02:30:00"']
            bad = ['"2024-01-20 10:00:00"', '"2024-01-20"']
        elif field.type.startswith("decimal"):
            good = ["100", "150.00", "2e2", "499.99", "500.0", "600"]
            bad = ["0.001", "1e10", "1e400", '"5"', "1e-30"]
        elif field.type != "string":
            base = field.low or 2
            good = [f"{base}", f"{base + 1}.0"]
            bad = ["-7", "1.5", "32768", "9" * 45, "true", f"1.{'0' * 25}1"]
        else:
            good = [json.dumps(code) for code in field.allowed] or [
                '""',
                '"\\u00e9"',
                '"c1"',
                '"x"',
            ]
            bad = ["5", "{}", "[]", '"zz"', json.dumps("😀" * (field.width or 0) + " ")]
        return (
            self.pick(*good)
            if self.random.random() < 0.93
            else self.pick("null", "null", *bad)
        )

    def row_change(self, n: int) -> dict:
        table, prefix, count = self.pick(
            (t.CUSTOMERS, "u", 32),
            (t.CUSTOMERS, "u", 32),
            (t.CARDS, "c", 32),
            (t.LIMITS, "c", 30),
            (t.LIMITS, "c", 30),
            (t.DESIGNS, "d", 60),
            (t.TEMPLATES, "p", 12),
        )
        operation = self.pick("INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE")
        fields = self.random.choices(table.fields, k=self.random.randint(0, 5))
        if operation == "INSERT":
            required_fields = [
                field
                for field in table.value_fields
                if field.required and field.default is None
            ]
            fields = fields[:2] + self.mostly(required_fields, required_fields[1:])
        members = [f'"{field.name}": {self.json_value(field)}' for field in fields]
        members += self.mostly(
            [], ['"Status": 1'], ['"addresses": [1]', '"assets": {}']
        )
        payload = self.mostly(" {" + ", ".join(members) + "}\n", *MALFORMED_PAYLOADS)
        return row(
            ROW_CHANGES,
            n,
            changed_at=self.feed_time(),
            table_name=self.mostly(table.name, table.name, "Cards"),
            operation=self.mostly(operation, operation, "update"),
            record_id=self.key(prefix, count),
            payload=None if operation == "DELETE" else payload,
            changed_by=self.pick(None, "desk"),
            ip_address="192.0.2.1",
        )

    def repayment(self, n: int) -> dict:
        return row(
            t.REPAYMENTS,
            n,
            card_id=self.key("c", 30),
            amount=self.pick(*AMOUNTS),
            paid_at=self.ledger_time(),
            status=self.mostly("SETTLED", "RETURNED", "settled"),
            booked_at=self.pick(None, self.ledger_time()),
        )

    def rate(self, n: int) -> dict:
        return row(
            t.EXCHANGE_RATES,
            n,
            rate_date=self.ledger_time().date() + timedelta(30),
            currency=self.pick("USD", "BRL"),
            brl_per_unit=self.pick(4.5, 5.123455, 5.5, 0, None),
        )

    def feed(self, factory, count: int) -> list[dict]:
        rows = [factory(n) for n in range(1, count + 1)]
        rows_with_duplicates = (
            rows + self.random.choices(rows, k=count // 10) + [rows[0]] * (count // 5)
        )
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    gen = _AdversarialDataGenerator(seed)
    products = [
        row(
            t.CARD_TYPES,
            n,
            type_name=f"type{n % 5}",
            product_class=product_class,
            is_active=n != 4,
            network=gen.pick("VISA", "ELO", "AMEX"),
            tier=gen.pick("STANDARD", "GOLD", "TIN"),
            annual_fee=120,
            minimum_income=income,
            minimum_credit_score=gen.pick(None, 500, 500, 1001) if n > 1 else 0,
            benefits=gen.pick(None, '["Caf\\u00e9", "x", "x"]', *JSON_LISTS[-7:]),
        )
        for n, product_class, income in zip(
            range(1, 7),
            ["CREDIT"] * 3 + ["DEBIT", "PREPAID", "credit"],
            [None, 0, 3000, None, -5, 3000.01],
        )
    ]
    # The ledger references nearly every card or its account. This card is unreferenced, so it can be deleted along
    # with its design.
    deletion = dict(
        changed_at=datetime(2024, 1, 23),
        table_name="cards",
        operation="DELETE",
        record_id="unused",
    )
    unused_design = row(t.DESIGNS, "of unused", card_id="unused")
    return {
        "customers": [gen.customer(n) for n in range(30)],
        "card_types": products,
        "cards": [gen.card(n) for n in range(30)] + [row(t.CARDS, "unused")],
        "card_accounts": [gen.account(n) for n in range(31) if n != 7],
        "card_limits": [gen.limits(n) for n in range(31) if n not in (3, 8)],
        "card_status_history": [gen.move(n) for n in range(200)],
        "card_transactions": [gen.transaction(n) for n in range(1200)]
        + gen.patterned_transactions(),
        "design_templates": [gen.template(n) for n in range(12)],
        "card_designs": [gen.design(n) for n in range(80)] + [unused_design],
        "transaction_requests": gen.feed(gen.payment_request, 700),
        "card_requests": gen.feed(gen.service_request, 500),
        "row_changes": gen.feed(gen.row_change, 900)
        + [row(ROW_CHANGES, 901, **deletion)],
        "account_repayments": [gen.repayment(n) for n in range(150)],
        "exchange_rates": [gen.rate(n) for n in range(20)],
    }
