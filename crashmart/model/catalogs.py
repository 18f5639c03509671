"""Official labels for the coded fields, ordered by code starting at 1.

These labels appear in query results, so spelling and accents must be preserved.
"""

STATES = (
    "Aguascalientes",
    "Baja California",
    "Baja California Sur",
    "Campeche",
    "Coahuila",
    "Colima",
    "Chiapas",
    "Chihuahua",
    "Ciudad de México",
    "Durango",
    "Guanajuato",
    "Guerrero",
    "Hidalgo",
    "Jalisco",
    "Estado de México",
    "Michoacán",
    "Morelos",
    "Nayarit",
    "Nuevo León",
    "Oaxaca",
    "Puebla",
    "Querétaro",
    "Quintana Roo",
    "San Luis Potosí",
    "Sinaloa",
    "Sonora",
    "Tabasco",
    "Tamaulipas",
    "Tlaxcala",
    "Veracruz",
    "Yucatán",
    "Zacatecas",
)

WEEKDAYS = (
    "Lunes",
    "Martes",
    "Miércoles",
    "Jueves",
    "Viernes",
    "Sábado",
    "Domingo",
    "No especificado",
)

MONTHS = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)

SEXES = ("Se fugó", "Hombre", "Mujer")

ACCIDENT_TYPES = (
    "Colisión con vehículo automotor",
    "Colisión con peatón / atropellamiento",
    "Colisión con animal",
    "Colisión con objeto fijo",
    "Volcadura",
    "Caída de pasajero",
    "Salida del camino",
    "Incendio",
    "Colisión con ferrocarril",
    "Colisión con motocicleta",
    "Colisión con ciclista",
    "Otro",
)

CAUSES = (
    "Conductor",
    "Peatón o pasajero",
    "Falla del vehículo",
    "Mala condición del camino",
    "Otra",
)
