"""Identity clusters against a union-find over the same links.

The e-mails and phones below are made up for the test.
"""

from collections import defaultdict

from strata.functions.keys import email_key, phone_digits
from strata.operators import identity
from strata.plans import common as c
from strata.schemas import LANDING_FIELDS


def union_find_clusters(pairs, emails, max_links):
    by_email, by_phone = defaultdict(set), defaultdict(set)
    for e, p in pairs:
        by_email[e].add(p)
        by_phone[p].add(e)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e, p in pairs:
        if len(by_email[e]) <= max_links and len(by_phone[p]) <= max_links:
            parent[find(("e", e))] = find(("p", p))
    members = defaultdict(list)
    for e in emails:
        members[find(("e", e))].append(e)
    phones = defaultdict(set)
    for e, p in pairs:
        if len(by_email[e]) <= max_links and len(by_phone[p]) <= max_links:
            phones[find(("p", p))].add(p)
    out = {}
    for root, es in members.items():
        for e in es:
            out[e] = (min(es), len(es), len(phones.get(root, ())))
    return out


def _check(spark, landing, max_links):
    rows = landing.select(email_key("email").alias("e"), phone_digits("telefone").alias("p")).collect()
    emails = {r.e for r in rows if r.e is not None}
    pairs = {(r.e, r.p) for r in rows if r.e is not None and r.p is not None}
    want = union_find_clusters(pairs, emails, max_links)
    got = {r.email: (r.cluster_key, r.cluster_emails, r.cluster_phones) for r in identity.identity_clusters(landing, max_links).collect()}
    assert got == want


def test_chain_and_hub(spark):
    base = dict.fromkeys(LANDING_FIELDS)
    recs = [
        ("a@x.org", "(11) 1234-5678"), ("b@x.org", "11 1234 5678"), ("b@x.org", "2222-3333 x12"),
        ("c@x.org", "22223333"), ("d@x.org", "123"), (" A@X.ORG ", None), (None, "99998888"),
        ("", "99998888"), ("hub@x.org", "10000001"), ("hub@x.org", "10000002"), ("hub@x.org", "10000003"),
        ("e@x.org", "10000001"),
    ]
    data = [tuple({**base, "email": e, "telefone": t}[f] for f in LANDING_FIELDS) for e, t in recs]
    landing = spark.createDataFrame(data, ", ".join(f"{f} string" for f in LANDING_FIELDS))
    _check(spark, landing, max_links=2)
    _check(spark, landing, max_links=50)


def test_landing_table(spark, tables):
    _check(spark, c.landing(spark, tables), max_links=50)


def test_long_chain(spark):
    # A chain of 300 e-mails, each sharing a phone with the next.
    base = dict.fromkeys(LANDING_FIELDS)
    recs = []
    for i in range(300):
        recs.append((f"user{i:04d}@x.org", f"{10000000 + i}"))
        recs.append((f"user{i:04d}@x.org", f"{10000000 + i + 1}"))
    data = [tuple({**base, "email": e, "telefone": t}[f] for f in LANDING_FIELDS) for e, t in recs]
    landing = spark.createDataFrame(data, ", ".join(f"{f} string" for f in LANDING_FIELDS))
    _check(spark, landing, max_links=50)
