"""Domain configuration for electricity tariffs: column names, lookup dictionaries and file naming."""

from dataclasses import dataclass

# Maps the eleven source columns of a tariff list to their names in the standardised table.
STANDARD_NAMES = {
    "fecha_de_reporte": "RPRT_DT",
    "pais": "CTRY_CD",
    "proveedor": "SPLY_NM_FULL",
    "categoria": "RT",
    "tipo_de_cargo": "TP_CHRG",
    "consumo": "CNSMPT",
    "precio_kwh": "PRC_PER_KWH_WH_IVA_PBL_RT",
    "precio_potencia": "PRC_PER_KW_WH_IVA_POT",
    "tarifa_cargo": "PRC_PER_TRF_CHRG",
    "inicio_tarifa": "INV_PBL_RT_START",
    "fin_tarifa": "INV_PBL_RT_END",
}
SHORT_NAME = "SPLY_NM"
STANDARD_END = STANDARD_NAMES["fin_tarifa"]

TARIFF_COLUMNS = tuple(STANDARD_NAMES)
DATE_COLUMNS = ("fecha_de_reporte", "inicio_tarifa", "fin_tarifa")
PRICE_COLUMNS = ("precio_kwh", "precio_potencia", "tarifa_cargo")
REQUIRED_COLUMNS = ("pais", "proveedor", *DATE_COLUMNS)

# Composite key of a tariff. Values are compared as exact strings, with null-safe equality.
TARIFF_KEY = ("feed", "proveedor", "categoria", "tipo_de_cargo", "consumo")

# The charge type of a price per kWh at any time of day, and the band that covers all consumption.
ENERGY_CHARGE = "Energía"
ALL_CONSUMPTION_BAND = "Todo"

# The feeds used when none are configured, and whether each sends workbooks.
DEFAULT_FEEDS = {"bo": True, "gt": True, "hn": True, "sv": False}

# Maps country names to ISO codes. Source values must match exactly.
COUNTRY_CODES = {
    "Bolivia": "BO",
    "Colombia": "CO",
    "El Salvador": "SV",
    "Guatemala": "GT",
    "Honduras": "HN",
    "Salvador": "SV",
}

# The supplier dictionary used when none is configured. Maps exact spellings to short names.
DEFAULT_SUPPLIERS = {
    "AES CLESA Y COMPANIA S EN C DE C V": "AES",
    "CAESS S A DE C V": "CAESS",
    "CARIBEMAR": "CARIBEMAR",
    "CARIBESOL": "CARIBESOL",
    "CELSIA TOLIMA": "CELSIA",
    "CENTRAL HIDROELÉCTRICA DE CALDAS S.A E.S.P": "CHEC",
    "CENTRALES ELECTRICAS DEL NORTE DE SANTANDER SA ESP CENS": "CENS",
    "CODENSA S.A": "ESP",
    "COMPAÑIA ELECTRICA SUCRE S A": "CESSA",
    "COOPERATIVA RURAL DE ELECTRIFICACION L T D A": "CRE",
    "DISTRIBUIDORA DE ELECTRICIDAD DE OCCIDENTE SA": "DEOCSA",
    "DISTRIBUIDORA DE ELECTRICIDAD DE ORIENTE SA": "DEORSA",
    "DISTRIBUIDORA DE ELECTRICIDAD DEL SUR S A DE C V": "DELSUR",
    "DISTRIBUIDORA ELECTRICA DE USULUTAN S A DE C V": "DEUSEM",
    "ELECTRICIDAD DE LA PAZ S A": "DELAPAZ",
    "EMCALI E.I.C.E. ESP": "EMCALI",
    "EMPRESA DE LUZ Y FUERZA ELECTRICA COCHABAMBA S A": "ELFEC",
    "EMPRESA ELECTRICA DE GUATEMALA S A": "EEGSA",
    "EMPRESA ELECTRICA DE GUATEMALA SA": "EEGSA",
    "EMPRESA ELECTRICA DE ORIENTE S A DE C V": "EEO",
    "EMPRESAS PÚBLICAS DE MEDELLIN E.S.P.": "EPM",
    "ENEE": "ENEE",
    "ENEL COLOMBIA S.A. E.S.P": "ENEL",
    "ENERGIA DE PEREIRA S.A E.S.P": "EEP",
    "ENERTOTAL": "ENERTOTAL",
    "ESSA ELEC.SANTANDER": "ESSA",
    "FIDEICOMISOS SOCIEDAD FIDUCIARIA DE OCCIDENTE SA": "FIDUOCCIDENTE",
    "FIDUCIARIA BOGOTA S.A.": "FIDUBOGOTA",
    "SERVICIOS ELECTRICOS POTOSI SA": "SEPSA",
}
UNKNOWN_SUPPLIER = "Unknown"
# Optional column of the feeds table that lists the date formats used in a feed's workbooks.
DATE_FORMATS = "date_formats"

# Strings treated as null in a workbook cell. These match the pandas default NA values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


@dataclass(frozen=True)
class NamingConvention:
    """Path convention for drops: ``<folder_prefix><feed>/<file_prefix><feed>_<yyyyMMdd>.<extension>``."""

    folder_prefix: str = "rates_"
    file_prefix: str = "rate_"


DEFAULT_NAMING = NamingConvention()
