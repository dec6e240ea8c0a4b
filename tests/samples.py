"""Row factories for source tables, with sensible defaults. All names are synthetic."""

from datetime import datetime
from decimal import Decimal

TODAY = datetime(2024, 1, 30, 8)
YESTERDAY = datetime(2024, 1, 29, 8)
LONG_AGO = datetime(2023, 1, 1)


def account(userid, **overrides):
    row = {
        "export_group_id": "t1",
        "reseller": "R1",
        "plancode": "Web",
        "upd_stamp": TODAY,
    }
    return row | {"userid": userid, "acct_status": "A", "status": "A"} | overrides


def make_addon(userid, virtkey, **overrides):
    row = {"export_group_id": "t1", "acct_code": "DomReg", "status_rec": "A"}
    return row | {"userid": userid, "virtkey": virtkey} | overrides


def client(customer, **overrides):
    return {"customer": customer, "status": "A"} | overrides


def make_holding(customer, name, **overrides):
    row = {"kind": "custprod", "product": "DomReg", "status": "N"}
    return row | {"customer": customer, "name": name} | overrides


def make_b_account(account_number, customer, server=None, status="A"):
    return {
        "account": account_number,
        "customer": customer,
        "server": server,
        "status": status,
    }


def make_account_holding(account_number, **overrides):
    row = {"kind": "acctprod", "product": "Web", "prod_version": 1, "segment": "linux"}
    return (
        row
        | {"account": account_number, "status": "N", "status_history": ["N"]}
        | overrides
    )


def hub_customer(customer_id, userid, **overrides):
    row = {"export_group_id": "t1", "ins_dt": LONG_AGO}
    return row | {"customer_id": customer_id, "customer_userid": userid} | overrides


def hub_domain(domain_id, fqdn):
    return {"domain_id": domain_id, "fqdn": fqdn}


def make_hub_product(product_id, name, description=None):
    row = {"kind": "product", "prod_name": name, "prod_description": description}
    return row | {"entity_id": product_id}


def make_hub_server(server_id, name):
    return {"kind": "server", "entity_id": server_id, "server_name": name}


def make_product_link(customer_id, product_id, server_id=None):
    row = {"customer_id": customer_id, "product_id": product_id, "server_id": server_id}
    return row | {"kind": "cust_prod"}


def product_domain_link(customer_id, domain_id, product_id):
    row = {"customer_id": customer_id, "domain_id": domain_id, "product_id": product_id}
    return row | {"kind": "cust_prod_domain"}


def domain_link(customer_id, domain_id):
    return {
        "kind": "customer_domain",
        "customer_id": customer_id,
        "domain_id": domain_id,
    }


def partner(kind, **overrides):
    row = {"export_group_id": "t1", "ppid": 1, "pricecode": "STD", "status_rec": "A"}
    return row | {"kind": kind} | overrides


def price(plancode, amount):
    return partner(
        "price", plancode=plancode, pr_month=None if amount is None else Decimal(amount)
    )


def catalog_entry(code, description, family):
    row = {
        "export_group_id": "t1",
        "status_rec": "A",
        "prod_versions": [1],
        "acct_code": code,
    }
    return row | {"product_type_desc": description, "product_family_desc": family}


PARTNER_HIERARCHY = [
    partner("tenant"),
    partner("dealer", dealerid="R1"),
    partner("subchannel", id_channel="Retail", id_subchannel="Shop"),
]
CATALOG = [
    catalog_entry("Web", "Web Plan", "Hosting"),
    catalog_entry("DomReg", "Domain Name", "Domain Products"),
]
