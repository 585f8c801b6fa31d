"""Alert message outbox. Messages are queued for an external mailer; this module does not send them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.display import (
    currency_text,
    format_date_stamp,
    format_date,
    html_escaped,
    report_folder,
    report_name,
)
from holdfast.reports.days import overwrite_date_partition
from holdfast.reports.recipients import with_owner_email
from holdfast.reports.summaries import OVERALL, OWNER
from holdfast.session import run_concurrently
from holdfast.sources.lakehouse import Lakehouse
from holdfast.sources.scratch import checkpointed

MESSAGE_COLUMNS = (
    "scope",
    "cs_owner",
    "recipient",
    "subject",
    "report_name",
    "n_alto",
    "n_medio",
    "mrr_risco_text",
    "body",
)

_BODY_TEMPLATE = """\
<!DOCTYPE html>
<html lang="pt-BR">
<head><meta charset="utf-8"><title>%1$s</title></head>
<body>
<p>Olá, %3$s!</p>
<p>Esta é a situação em %2$s:</p>
<ul>
<li>Contas em risco alto: <strong>%4$s</strong></li>
<li>Contas em risco médio: <strong>%5$s</strong></li>
<li>MRR em risco: <strong>%6$s</strong></li>
</ul>
<p>Cada conta está no relatório <em>%7$s</em>.</p>
</body>
</html>
"""


@dataclass(frozen=True)
class MailingConfig:
    """The title of all messages and reports, and the optional recipient of the overall report."""

    title: str = "Risco de Clientes"
    manager_address: str | None = None


def compose_messages(
    metrics: DataFrame, recipients: DataFrame, as_of: date, mailing: MailingConfig
) -> DataFrame:
    """Build one message per report. ``recipient`` is null if no email address is known."""
    report_date = F.lit(as_of)
    owner = F.col("cs_owner")
    is_overall = F.col("scope") == OVERALL
    title = F.lit(mailing.title)
    name = report_name(owner, report_date)
    mrr_at_risk = currency_text(F.col("mrr_risco"))
    subject = F.when(
        is_overall,
        F.format_string("%s — Resumo Geral %s", title, format_date(report_date)),
    ).otherwise(
        F.format_string(
            "%s — Sua Carteira %s (%s em risco alto)",
            title,
            format_date(report_date),
            "n_alto",
        )
    )
    addressee = F.when(is_overall, "time de CS").otherwise(html_escaped(owner))
    body = F.format_string(
        _BODY_TEMPLATE,
        html_escaped(title),
        format_date(report_date),
        addressee,
        "n_alto",
        "n_medio",
        mrr_at_risk,
        html_escaped(name),
    )
    return with_owner_email(metrics, recipients).withColumns(
        {
            "message_id": F.concat_ws(
                "-", format_date_stamp(report_date), report_folder(owner)
            ),
            "recipient": F.when(
                is_overall, F.lit(mailing.manager_address or None)
            ).otherwise(F.col("email")),
            "subject": subject,
            "report_name": name,
            "mrr_risco_text": mrr_at_risk,
            "body": body,
        }
    )


def queue_alerts(
    lake: Lakehouse,
    metrics: DataFrame,
    recipients: DataFrame,
    as_of: date,
    mailing: MailingConfig,
) -> DataFrame:
    """Store the day's messages in ``ops/outbox`` and return them; owners without an address go to ``ops/unrouted``.

    A second run for a day replaces that day's messages under the same ``message_id``, so a mailer that remembers
    the ids that it has sent sends each once.
    """
    messages = checkpointed(compose_messages(metrics, recipients, as_of, mailing))
    is_unrouted = F.isnull("recipient") & (F.col("scope") == OWNER)
    outputs = {
        "outbox": messages.filter(F.isnotnull("recipient")).select(
            "message_id", *MESSAGE_COLUMNS
        ),
        "unrouted": messages.filter(is_unrouted).select(
            "cs_owner", "accounts", "n_alto"
        ),
    }
    outbox, _ = run_concurrently(
        lake.spark,
        lambda name: overwrite_date_partition(
            lake.table("ops", name), as_of, outputs[name]
        ),
        outputs,
    )
    return outbox
