"""Changes of sales and people carried to gold, whatever the order and number of batches."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from conftest import duck, tables_dir
from mercalake.plans.medallion import GOLD_COLUMNS, new_lake
from mercalake.session import run_folder
from mercalake.sources.tables import read_source, read_sources
from mercalake.streaming import changes_to_gold, cdc_stream


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(changes_to_gold.cdc_to_gold_query, changes_to_gold.CDC_TO_GOLD_SQL),
                                     (cdc_stream.order_item_upserts_query, cdc_stream.ORDER_ITEM_UPSERTS_SQL)], ids=["gold", "lines"])
def test_matches_reference_sql(spark, folder, job, sql):
    found = job(spark, tables_dir(folder))
    assert found.count() > 50
    assert_same(found, duck(tables_dir(folder)).execute(sql).df())


def test_any_split_and_a_restart_with_replayed_messages_lead_to_the_same_gold(spark):
    folder, lake = tables_dir("sf0.001"), new_lake(spark, "changes_test")
    known = read_sources(spark, folder, ("pessoas", "produtos", "categorias"))
    sources = {n: run_folder(spark, n) for n in ("cdc_vendas", "cdc_mensagens")}

    def run(parts):
        """Two files for each stream, their messages in no order of time, then a run until all is consumed."""
        streams = []
        for name, source in sources.items():
            messages = read_source(spark, folder, name)
            for i in parts:
                # The third file repeats the messages of the first.
                messages.where(F.pmod(F.xxhash64("deslocamento"), F.lit(2)) == i % 2).coalesce(1).write.parquet(f"{source}/part={i}")
            streams.append(spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", "1").parquet(source + "/*"))
        for q in changes_to_gold.start_changes_to_gold(*streams, known, lake, f"{lake.root}/progress", buckets=3):
            q.awaitTermination()
            assert q.exception() is None

    run([0])
    run([1, 2])
    assert_same(lake.read("gold", "itens_by_person").select(*GOLD_COLUMNS), duck(folder).execute(changes_to_gold.CDC_TO_GOLD_SQL).df())


def _event(table, lsn, op, **row):
    """A made-up change message."""
    import json
    image = {"before" if op == "d" else "after": row}
    return "t", 0, lsn, None, json.dumps({"op": op, **image, "source": {"table": table, "lsn": lsn, "ts_ms": 0}}), 0


def test_renames_and_deletions_reach_gold(spark):
    lake, schema = new_lake(spark, "renames"), "topico string, particao int, deslocamento long, chave string, valor string, recebido_em long"
    known = {"pessoas": spark.sql("select 7L as id, 'Ana' as nome, 'F' as sexo, date'1990-01-01' as dt_nasc, timestamp_ntz'2024-01-01' as created_at, timestamp_ntz'2024-01-01' as updated_at"),
             "produtos": spark.sql("select id, 1L as id_categoria, 'livro' as descricao, now() as created_at, now() as updated_at from range(1, 4)"),
             "categorias": spark.sql("select 1L as id, 'Livros' as descricao")}
    changes_to_gold.load_dimensions(lake, known, 2)
    sales = lambda *events: changes_to_gold.apply_sales(lake, spark.createDataFrame(list(events), schema), 2)
    people = lambda *events: changes_to_gold.apply_people(lake, spark.createDataFrame(list(events), schema), 2)
    gold = lambda: sorted((r.id_pedido, r.id_produto, r.nome, str(r.total)) for r in lake.read("gold", "itens_by_person").collect())
    line = lambda lsn, op, product, total: _event("itens_pedidos", lsn, op, id_pedido=50, id_produto=product, qtde=1, valor_total=total)

    sales(line(3, "c", 1, 9.995), line(4, "c", 2, None), _event("auditoria_pedidos", 5, "c", id_pedido=50, dispositivo="x"))
    assert gold() == []
    sales(_event("pedidos", 2, "c", id=50, id_pessoa=7, dt_venda=0))
    assert gold() == [(50, 1, "Ana", "10.00"), (50, 2, "Ana", "0.00")]
    people(_event("pessoas", 10, "u", id=7, nome="Bia"))
    sales(line(8, "d", 2, None))
    assert gold() == [(50, 1, "Bia", "10.00")]
    people(_event("pessoas", 9, "u", id=7, nome="late"), _event("pessoas", 11, "c", id=8, nome="Caio"))
    sales(line(7, "u", 2, 5.0), _event("pedidos", 12, "u", id=50, id_pessoa=8, dt_venda=0))
    assert gold() == [(50, 1, "Caio", "10.00")]
    people(_event("pessoas", 13, "d", id=8))
    assert gold() == []
    people(_event("pessoas", 14, "c", id=8, nome="Davi"))
    assert gold() == [(50, 1, "Davi", "10.00")]
    sales(_event("pedidos", 15, "d", id=50))
    assert gold() == [] and lake.read("silver", "fato_pedidos").count() == 0
