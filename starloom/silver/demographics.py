"""Parse the thirteen demographic fields stored as XML in a person record."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.xml_fields import with_child_texts

ROOT_ELEMENT = "IndividualSurvey"

# SQL templates that convert an element's text, {0}, to a typed value. Dates are formatted like 1981-02-05Z.
TEXT = "{0}"
COUNT = "try_cast({0} AS int)"
AMOUNT = "try_cast({0} AS decimal(18,4))"
DAY = r"try_cast(regexp_extract({0}, r'^(\d\d\d\d-\d\d-\d\d)Z\z') AS date)"
FLAG = "{0} = '1'"

# Output column -> (XML element, conversion template).
FIELDS = {
    "total_purchase_ytd": ("TotalPurchaseYTD", AMOUNT),
    "date_first_purchase": ("DateFirstPurchase", DAY),
    "birth_date": ("BirthDate", DAY),
    "marital_status": ("MaritalStatus", TEXT),
    "yearly_income": ("YearlyIncome", TEXT),
    "gender": ("Gender", TEXT),
    "total_children": ("TotalChildren", COUNT),
    "number_children_at_home": ("NumberChildrenAtHome", COUNT),
    "education": ("Education", TEXT),
    "occupation": ("Occupation", TEXT),
    "home_owner_flag": ("HomeOwnerFlag", FLAG),
    "number_cars_owned": ("NumberCarsOwned", COUNT),
    "commute_distance": ("CommuteDistance", TEXT),
}


def with_demographics(person_df: DataFrame, document: str) -> DataFrame:
    """Add typed columns parsed from the XML column ``document``; missing or unparseable values are null."""
    elements = {column: element for column, (element, _) in FIELDS.items()}
    cast_exprs = (
        f"{template.format(column)} AS {column}"
        for column, (_, template) in FIELDS.items()
    )
    extracted_df = with_child_texts(person_df, document, ROOT_ELEMENT, elements)
    return extracted_df.selectExpr(f"* EXCEPT ({', '.join(FIELDS)})", *cast_exprs)
