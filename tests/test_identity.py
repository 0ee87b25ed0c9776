"""Tests for phone normalization and identity resolution. Phone numbers and email addresses are synthetic."""

from orderloom.plans.identity import queries
from tests.support import assert_same_rows, customer, add_row_numbers


def normalize_phone_numbers(spark, make_source, phones, **kwargs):
    records = add_row_numbers(
        customer(customer_id, phone=phone) for customer_id, phone in enumerate(phones)
    )
    result_df = queries.phone_country_normalize(
        spark, make_source(raw_customers=records), **kwargs
    )
    return {row.phone: row for row in result_df.collect()}


def test_equivalent_phone_formats_normalize_to_same_number(spark, make_source):
    national = ["(555) 010-0199", "5550100199 x12", "٥٥٥.٠١٠.٠١٩٩", "Tel: 555 010 0199"]
    international = [
        "+1 555-010-0199",
        "15550100199",
        "＋１ ５５５ ０１０ ０１９９",
        "001 555 010 0199 Ext. 12",
    ]
    rows = normalize_phone_numbers(spark, make_source, national + international)
    assert {
        (row.international_phone, row.country_code, row.dialable)
        for row in rows.values()
    } == {("+15550100199", "1", True)}
    assert {phone for phone, row in rows.items() if row.country_assumed} == set(
        national
    )
    assert [row.extension for row in rows.values() if row.extension] == ["12", "12"]


def test_parses_country_codes_of_every_length(spark, make_source):
    expected = {
        "+44 (0)20 7946 0000": ("+442079460000", "44"),
        "011 44 20 7946 0001": ("+442079460001", "44"),
        "+45 20 00 00 01": ("+4520000001", "45"),
        "9995550100199": ("+9995550100199", "999"),
        "+1 (555) 123-4567": ("+15551234567", "1"),
        "555-987-6543": ("+15559876543", "1"),
        "(555) 333 4444": ("+15553334444", "1"),
        "+44 20 7123 1234": ("+442071231234", "44"),
    }
    rows = normalize_phone_numbers(spark, make_source, expected)
    assert {
        phone: (row.international_phone, row.country_code)
        for phone, row in rows.items()
    } == expected


def test_default_country_is_configurable(spark, make_source):
    rows = normalize_phone_numbers(
        spark, make_source, ["01 99 00 12 34"], home_code="33", home_length=9
    )
    assert [row.international_phone for row in rows.values()] == ["+33199001234"]


def test_invalid_phone_numbers_report_failure_reason(spark, make_source):
    expected = {
        None: "missing",
        " ": "missing",
        "no phone": "no_number",
        "Ext 444": "no_number",
        "desk 12": "too_short",
        "+1 555 0100": "too_short",
        "+1 555 010 01999": "too_long",
        "+49 1234 5678 9012 3456": "too_long",
        "1-555-010-SHOP": "has_letters",
        "+0 555 010 0199": "bad_country_code",
        "000-000-0000": "filler",
        "020 7946 0000": "bad_country_code",
        "011 683 4002": "too_short",
        "1234567890": "bad_area_code",
        "012 345 6789": "bad_area_code",
        "1-800-555-DINO": "has_letters",
    }
    rows = normalize_phone_numbers(spark, make_source, expected)
    assert {phone: row.problem for phone, row in rows.items()} == expected
    assert {(row.dialable, row.international_phone) for row in rows.values()} == {
        (False, None)
    }


def test_identity_clusters_ignore_placeholder_and_invalid_contacts(spark, make_source):
    records = [
        customer(3, email=" Jo@mail.example"),
        customer(2, email="jo@mail.example"),
        customer(2, phone="(555) 010-0199"),
        customer(1, phone="555.010.0199"),
        customer(4, phone="+1 555 010 0199", email="al@mail.example"),
        customer(None, phone="5550100199", email="al@mail.example"),
        *(
            customer(customer_id, email="unknown@domain.com", phone="٠٠٠٠٠٠٠٠٠٠")
            for customer_id in (5, 6)
        ),
        *(
            customer(customer_id, email="none", phone="555-0100")
            for customer_id in (5, 6)
        ),
    ]
    clusters_df = queries.customer_identity_clusters(
        spark, make_source(raw_customers=add_row_numbers(records))
    )
    assert_same_rows(
        clusters_df, [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]
    )
