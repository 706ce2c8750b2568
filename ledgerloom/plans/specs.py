"""Entity specs of the accounting API: where each bronze column comes from.

A spec is data, not code: the bronze builder turns it into one ``from_json``
schema and one ``select``.  Adding an endpoint means adding a spec here.

Column kinds:

* ``text``      string content; any other JSON value as its JSON text
* ``numeric``   lenient decimal(18,6): numbers, numeric strings, true=1, false=0
* ``number``    strict decimal(18,6): numbers and numeric strings only (catalogs)
* ``boolean``   lenient boolean (see ``variant_boolean``)
* ``date``      ``YYYY-MM-DD`` text, invalid gives NULL
* ``timestamp`` ISO instant with offset
* ``json``      JSON text of the value as sent (strings keep their quotes)
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Column:
    name: str
    path: str
    kind: str = "text"

    @property
    def top(self) -> str:
        return self.path.split(".", 1)[0]

    @property
    def nested(self) -> bool:
        return "." in self.path


@dataclass(frozen=True)
class EntitySpec:
    table: str
    endpoint: str
    columns: tuple[Column, ...]
    key_path: str = "id"
    singleton: bool = False
    catalog: bool = False
    incremental: bool = False
    # Landing feed that carries the endpoint (catalogs come from response pages).
    feed: str = ""
    # JSON path of the creation date used by incremental syncs (None: always loaded).
    created_path: str | None = "date"

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


def _cols(*items: tuple) -> tuple[Column, ...]:
    return tuple(Column(*it) for it in items)


# Catalog endpoints: landed as whole response pages, loaded in full.
CATALOGS: tuple[EntitySpec, ...] = (
    EntitySpec("categorias_productos", "/item-categories", _cols(
        ("nombre", "name"), ("descripcion", "description"), ("estado", "status")), catalog=True),
    EntitySpec("listas_precio", "/price-lists", _cols(
        ("nombre", "name"), ("tipo", "type"), ("principal", "main", "boolean"),
        ("moneda", "currency", "json"), ("estado", "status")), catalog=True),
    EntitySpec("campos_adicionales", "/custom-fields", _cols(
        ("nombre", "name"), ("clave", "key"), ("tipo", "type"), ("descripcion", "description"),
        ("valor_predeterminado", "defaultValue", "json"), ("configuracion", "settings", "json"),
        ("estado", "status")), catalog=True),
    EntitySpec("bodegas", "/warehouses", _cols(
        ("nombre", "name"), ("es_principal", "isDefault", "boolean"),
        ("centro_costo_id", "costCenter.id"), ("estado", "status")), catalog=True),
    EntitySpec("plantillas_numeracion", "/number-templates", _cols(
        ("nombre", "name"), ("prefijo", "prefix"), ("tipo_documento", "documentType"),
        ("tipo_subdocumento", "subDocumentType", "json"), ("es_principal", "isDefault", "boolean"),
        ("es_electronica", "isElectronic", "boolean"), ("autoincremento", "autoincrement", "boolean"),
        ("siguiente_numero", "nextInvoiceNumber", "number"), ("numero_maximo", "maxInvoiceNumber", "number"),
        ("fecha_inicio", "startDate", "date"), ("fecha_fin", "endDate", "date"), ("estado", "status")),
        catalog=True),
    EntitySpec("impuestos", "/taxes", _cols(
        ("nombre", "name"), ("porcentaje", "percentage", "number"), ("tipo", "type"),
        ("estado", "status")), catalog=True),
    EntitySpec("retenciones", "/retentions", _cols(
        ("nombre", "name"), ("porcentaje", "percentage", "number"), ("tipo", "type"),
        ("tipo_retencion_606", "retentionType606"), ("calculado_por", "calculatedBy"),
        ("descripcion", "description"), ("estado", "status")), catalog=True),
    EntitySpec("terminos_pago", "/terms", _cols(
        ("nombre", "name"), ("dias", "days", "number"), ("estado", "status")), catalog=True),
    EntitySpec("monedas", "/currencies", _cols(
        ("nombre", "name"), ("simbolo", "symbol"), ("tasa_cambio", "exchangeRate", "number"),
        ("estado", "status")), key_path="code", catalog=True),
    EntitySpec("usuarios", "/users", _cols(
        ("nombre", "name"), ("apellido", "lastName"), ("correo", "email"),
        ("nombre_usuario", "username"), ("rol", "role", "json"), ("cargo", "position"),
        ("telefono", "phone"), ("codigo_telefono", "phoneCode"), ("idioma", "language"),
        ("permisos", "permissions", "json"), ("estado", "status")), catalog=True),
    EntitySpec("centros_costo", "/cost-centers", _cols(
        ("codigo", "code"), ("nombre", "name"), ("descripcion", "description"),
        ("estado", "status")), catalog=True),
    EntitySpec("cuentas_contables", "/categories", _cols(
        ("codigo", "code"), ("nombre", "name"), ("descripcion", "description"), ("tipo", "type"),
        ("naturaleza", "nature"), ("uso", "use", "json"), ("bloqueada", "blocked", "boolean"),
        ("solo_lectura", "readOnly", "boolean"), ("id_global", "idGlobal"), ("estado", "status")),
        catalog=True),
    EntitySpec("cuentas_bancarias", "/bank-accounts", _cols(
        ("nombre", "name"), ("numero", "number"), ("tipo", "type"), ("descripcion", "description"),
        ("saldo_inicial", "initialBalance", "number"), ("fecha_saldo_inicial", "initialBalanceDate", "date"),
        ("estado", "status")), catalog=True),
    EntitySpec("empresa", "/company", _cols(
        ("nombre", "name"), ("nombre_comercial", "tradeName"), ("identificacion", "identification", "json"),
        ("tipo_identificacion", "identificationType"), ("correo", "email"), ("telefono", "phone"),
        ("direccion", "address", "json"), ("sitio_web", "website"), ("moneda", "currency", "json"),
        ("zona_horaria", "timezone"), ("regimen", "regime"), ("sector", "sector"),
        ("numero_empleados", "employeesNumber", "number"), ("configuracion", "settings", "json")),
        singleton=True, catalog=True),
)

# Master and document endpoints: landed one record per feed row, synced incrementally.
DOCUMENTS: tuple[EntitySpec, ...] = (
    EntitySpec("contactos", "/contacts", _cols(
        ("nombre", "name"), ("tipo", "type", "json"), ("estado", "status"), ("correo", "email"),
        ("telefono_principal", "phonePrimary"), ("telefono_secundario", "phoneSecondary"),
        ("celular", "mobile"), ("direccion", "address", "json"),
        ("identificacion", "identificationObject", "json"), ("limite_credito", "creditLimit", "numeric"),
        ("lista_precio_id", "priceList.id"), ("vendedor_id", "seller.id"), ("termino_pago_id", "term.id"),
        ("fecha_creacion", "created_at", "timestamp"), ("fecha_actualizacion", "updated_at", "timestamp"),
        ("uuid", "uuid")), incremental=True, feed="feed_contacts", created_path="created_at"),
    EntitySpec("productos", "/items", _cols(
        ("nombre", "name"), ("descripcion", "description"), ("referencia", "reference", "json"),
        ("tipo", "type"), ("tipo_item", "itemType"), ("estado", "status"),
        ("categoria_id", "itemCategory.id"), ("precio", "price", "json"),
        ("inventario", "inventory", "json"), ("impuestos", "tax", "json"),
        ("subitems", "subitems", "json")), incremental=True, feed="feed_products", created_path=None),
    EntitySpec("ajustes_inventario", "/inventory-adjustments", _cols(
        ("fecha", "date", "date"), ("numero", "number"), ("prefijo", "prefix"),
        ("bodega_id", "warehouse.id"), ("centro_costo_id", "costCenter.id"), ("items", "items", "json"),
        ("total_costo", "totalCostOnlyAdjustment", "numeric")), incremental=True, feed="feed_documents"),
    EntitySpec("facturas_venta", "/invoices", _cols(
        ("numero", "numberTemplate.fullNumber"), ("plantilla_numeracion_id", "numberTemplate.id"),
        ("cliente_id", "client.id"), ("fecha", "date", "date"), ("fecha_vencimiento", "dueDate", "date"),
        ("estado", "status"), ("subtotal", "subtotal", "numeric"),
        ("subtotal_con_descuento", "subtotalWithDiscount", "numeric"), ("descuento", "discount", "json"),
        ("impuesto", "tax", "json"), ("total", "total", "numeric"), ("total_pagado", "totalPaid", "numeric"),
        ("saldo", "balance", "numeric"), ("metodo_pago", "paymentMethod"), ("tipo_pago", "paymentType"),
        ("tipo_ingreso", "incomeType"), ("vendedor_id", "seller.id"), ("bodega_id", "warehouse.id"),
        ("centro_costo_id", "costCenter.id"), ("lista_precio_id", "priceList.id"),
        ("termino_pago_id", "term.id"), ("observaciones", "observations"), ("items", "items", "json"),
        ("pagos_aplicados", "payments", "json")), incremental=True, feed="feed_invoices"),
    EntitySpec("cotizaciones", "/estimates", _cols(
        ("numero", "number"), ("plantilla_numeracion_id", "numberTemplate.id"), ("cliente_id", "client.id"),
        ("fecha", "date", "date"), ("fecha_vencimiento", "dueDate", "date"), ("estado", "status"),
        ("moneda", "currency", "json"), ("total", "total", "numeric"), ("vendedor_id", "seller.id"),
        ("bodega_id", "warehouse.id"), ("centro_costo_id", "costCenter.id"),
        ("lista_precio_id", "priceList.id"), ("observaciones", "anotation"), ("items", "items", "json")),
        incremental=True, feed="feed_estimates"),
    EntitySpec("remisiones", "/remissions", _cols(
        ("numero", "number"), ("plantilla_numeracion_id", "numberTemplate.id"), ("cliente_id", "client.id"),
        ("fecha", "date", "date"), ("fecha_vencimiento", "dueDate", "date"), ("estado", "status"),
        ("total", "total", "numeric"), ("vendedor_id", "seller.id"), ("bodega_id", "warehouse.id"),
        ("centro_costo_id", "costCenter.id"), ("cotizacion_id", "idEstimate"),
        ("observaciones", "anotation"), ("items", "items", "json")), incremental=True, feed="feed_documents"),
    EntitySpec("notas_credito", "/credit-notes", _cols(
        ("cliente_id", "client.id"), ("fecha", "date", "date"), ("estado", "status"),
        ("subtotal", "subtotal", "numeric"), ("descuento", "discount", "json"), ("impuesto", "tax", "json"),
        ("total", "total", "numeric"), ("total_aplicado", "totalApplied", "numeric"),
        ("facturas_relacionadas", "invoices", "json"), ("bodega_id", "warehouse.id"),
        ("centro_costo_id", "costCenter.id"), ("observaciones", "anotation"), ("items", "items", "json")),
        incremental=True, feed="feed_documents"),
    EntitySpec("notas_debito", "/debit-notes", _cols(
        ("cliente_id", "client.id"), ("fecha", "date", "date"), ("estado_emision", "emissionStatus"),
        ("tipo", "type"), ("total", "total", "numeric"), ("saldo", "balance", "numeric"),
        ("total_aplicado", "totalApplied", "numeric"), ("facturas_compra_relacionadas", "bills", "json"),
        ("categorias", "categories", "json"), ("bodega_id", "warehouse.id"),
        ("centro_costo_id", "costCenter.id"), ("observaciones", "observations")),
        incremental=True, feed="feed_documents"),
    EntitySpec("facturas_compra", "/bills", _cols(
        ("proveedor_id", "provider.id"), ("fecha", "date", "date"), ("fecha_vencimiento", "dueDate", "date"),
        ("estado", "status"), ("total", "total", "numeric"), ("total_pagado", "totalPaid", "numeric"),
        ("saldo", "balance", "numeric"), ("compras", "purchases", "json"), ("retenciones", "retentions", "json"),
        ("pagos_aplicados", "payments", "json"), ("bodega_id", "warehouse.id"),
        ("centro_costo_id", "costCenter.id"), ("sujeta_proporcionalidad", "subjectToProportionality", "boolean"),
        ("observaciones", "observations")), incremental=True, feed="feed_bills"),
    EntitySpec("ordenes_compra", "/purchase-orders", _cols(
        ("proveedor_id", "provider.id"), ("fecha", "date", "date"), ("fecha_entrega", "deliveryDate", "date"),
        ("estado", "status"), ("subtotal", "subTotal", "numeric"), ("total", "total", "numeric"),
        ("compras", "purchases", "json"), ("bodega_id", "warehouse.id"), ("centro_costo_id", "costCenter.id"),
        ("observaciones", "anotation")), incremental=True, feed="feed_documents"),
    EntitySpec("pagos", "/payments", _cols(
        ("tipo", "type"), ("fecha", "date", "date"), ("monto", "amount", "numeric"), ("estado", "status"),
        ("metodo_pago", "paymentMethod"), ("cliente_id", "client.id"), ("cuenta_bancaria_id", "bankAccount.id"),
        ("numero", "number"), ("plantilla_numeracion_id", "numberTemplate.id"),
        ("centro_costo_id", "costCenter.id"), ("facturas_compra_aplicadas", "bills", "json"),
        ("observaciones", "anotation")), incremental=True, feed="feed_payments"),
    EntitySpec("pagos_recurrentes", "/recurring-payments", _cols(
        ("cliente_id", "client.id"), ("cuenta_id", "account.id"), ("monto", "amount", "numeric"),
        ("fecha_inicio", "startDate", "date"), ("fecha_fin", "endDate", "date"),
        ("repetir_cada", "repeatEvery", "json"), ("fechas_editables", "datesEditable", "boolean"),
        ("plantilla_numeracion_id", "numberTemplate.id")), incremental=True, feed="feed_documents",
        created_path="startDate"),
    EntitySpec("comprobantes_contables", "/journals", _cols(
        ("fecha", "date", "date"), ("referencia", "reference"), ("cliente_id", "client.id"),
        ("total", "total", "numeric"), ("estado", "status"), ("observaciones", "observations"),
        ("asientos", "entries", "json")), incremental=True, feed="feed_documents"),
)

ALL_SPECS: tuple[EntitySpec, ...] = CATALOGS + DOCUMENTS
BY_TABLE: dict[str, EntitySpec] = {s.table: s for s in ALL_SPECS}
BY_ENDPOINT: dict[str, EntitySpec] = {s.endpoint: s for s in ALL_SPECS}

# Feed tables that carry exactly one endpoint each; the rest share feed_documents.
SINGLE_ENDPOINT_FEEDS = {
    "feed_contacts": "/contacts",
    "feed_products": "/items",
    "feed_invoices": "/invoices",
    "feed_estimates": "/estimates",
    "feed_bills": "/bills",
    "feed_payments": "/payments",
}
DOCUMENT_FEED = "feed_documents"
FEEDS = tuple(SINGLE_ENDPOINT_FEEDS) + (DOCUMENT_FEED,)
