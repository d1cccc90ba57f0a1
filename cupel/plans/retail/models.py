"""Product recommendations for retail customers."""

from pyspark.sql import DataFrame

from cupel.models.recommendation import recommend, train_recommender
from cupel.plans.retail.transforms import get_user_item_pairs
from cupel.sources.tables import materialize


def offers(
    lines: DataFrame, model_folder: str, count: int = 10, *, train: bool = False
) -> DataFrame:
    """Recommend the top ``count`` products for each customer in the raw invoice lines.

    Products the customer already purchased in ``lines`` are excluded. If ``train`` is set, the
    model is first trained on the valid lines and saved to ``model_folder``.
    """
    all_users = lines.selectExpr("customer_id AS user").dropna().distinct()
    interactions = materialize(
        get_user_item_pairs(lines).unionByName(all_users, allowMissingColumns=True)
    )
    if train:
        train_recommender(interactions.dropna(), model_folder)
    return recommend(interactions, model_folder, count).selectExpr(
        "user AS customer_id", "rank", "item AS stock_code", "score"
    )
