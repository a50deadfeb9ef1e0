"""Record linkage: cluster companies by shared contacts and resolve duplicate businesses.

Records are linked through shared blocking keys, then clustered with connected components.
This avoids all-pairs comparisons of records with the same street, name or contact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.functions import contacts
from firmroll.functions.measures import count_rows
from firmroll.operators.graph import connected_components
from firmroll.operators.matching import match_establishments
from firmroll.operators.skew import per_key, salted_join
from firmroll.operators.windows import Windows
from firmroll.schema import IDENTIFIER
from firmroll.sources.storage import materialize

# Ignore contacts shared by more companies than this: they are placeholders or accountants' details.
MAX_COMPANIES_PER_CONTACT = 20


def contact_groups(
    df: DataFrame, max_companies: int = MAX_COMPANIES_PER_CONTACT
) -> DataFrame:
    """Assign every company to a cluster connected by shared email addresses and phone numbers."""
    area_code = F.col("ddd_1")
    number = F.col("telefone_1")
    # The length prefix prevents key collisions: ('1', '23') vs. ('12', '3'), and phones vs. emails.
    phone_key = F.when(
        (area_code != "") & (number != ""),
        F.concat_ws(":", F.length(area_code), area_code, number),
    )
    email_key = F.concat(F.lit(":"), contacts.normalize_email("correio_eletronico"))
    company_contacts = df.select(
        "cnpj_basico", F.explode(F.array(email_key, phone_key)).alias("contact")
    ).dropna()

    def build_edges(company_contacts: DataFrame, windows: Windows) -> DataFrame:
        is_linkable = F.col("size").between(2, max_companies)
        aggregates = {"hub": F.min("cnpj_basico"), "size": count_rows()}
        edges = windows.in_groups(
            company_contacts.distinct(), [], is_linkable, **aggregates
        )
        return edges.select("cnpj_basico", "hub")

    components = connected_components(
        per_key(company_contacts, ["contact"], build_edges)
    )
    companies = df.select("cnpj_basico").distinct()
    return companies.join(
        components, F.col("cnpj_basico") == F.col("node"), "left"
    ).select(
        "cnpj_basico",
        F.coalesce("component", "cnpj_basico").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def resolve_business_entities(df: DataFrame) -> DataFrame:
    """Cluster establishments that represent the same business under different company IDs.

    See ``operators.matching`` for the matching rules.

    ``business_id`` is the cluster's smallest identifier; ``establishments`` and ``companies`` count
    its members and distinct company IDs. Unmatched establishments are omitted.
    """
    id_parts = F.from_json("node", "array<string>")
    members = connected_components(match_establishments(df)).select(
        *(id_parts[index].alias(name) for index, name in enumerate(IDENTIFIER)),
        "component",
        "size",
    )
    members = materialize(members, "members")
    company_counts = members.groupBy("component").agg(
        F.count_distinct("cnpj_basico").alias("companies")
    )
    return salted_join(
        members, company_counts.filter(F.col("companies") > 1), ["component"]
    ).select(
        *IDENTIFIER,
        F.array_join(F.from_json("component", "array<string>"), "-", "").alias(
            "business_id"
        ),
        F.col("size").alias("establishments"),
        "companies",
    )
