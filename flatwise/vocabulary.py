"""Default lookup tables for Ho Chi Minh City listings. All text is in Unicode form NFC."""

# Currency units and their value in triệu (millions of đồng).
UNIT_FACTORS = {
    "tỷ": 1000.0,
    "ty": 1000.0,
    "triệu": 1.0,
    "tr": 1.0,
    "nghìn": 0.001,
    "ngàn": 0.001,
    "k": 0.001,
    "đ": 0.000001,
    "vnđ": 0.000001,
    "đồng": 0.000001,
}

# "More than" phrases mapped to room counts, in lookup order.
ROOM_PHRASES = {"nhiều hơn 10": 11.0, "nhiều hơn 6": 7.0}

# Lowercase aliases mapped to canonical district names, in lookup order.
DISTRICT_ALIASES = {
    "bình chánh": "Huyện Bình Chánh",
    "binh chanh": "Huyện Bình Chánh",
    "nhà bè": "Huyện Nhà Bè",
    "nha be": "Huyện Nhà Bè",
    "hóc môn": "Huyện Hóc Môn",
    "hoc mon": "Huyện Hóc Môn",
    "củ chi": "Huyện Củ Chi",
    "cu chi": "Huyện Củ Chi",
    "cần giờ": "Huyện Cần Giờ",
    "can gio": "Huyện Cần Giờ",
    "thủ đức": "Thành phố Thủ Đức",
    "thu duc": "Thành phố Thủ Đức",
    "quận 2": "Thành phố Thủ Đức",
    "quan 2": "Thành phố Thủ Đức",
    "quận 9": "Thành phố Thủ Đức",
    "quan 9": "Thành phố Thủ Đức",
    "tân phú": "Quận Tân Phú",
    "tan phu": "Quận Tân Phú",
    "bình tân": "Quận Bình Tân",
    "binh tan": "Quận Bình Tân",
    "phú nhuận": "Quận Phú Nhuận",
    "phu nhuan": "Quận Phú Nhuận",
    "bình thạnh": "Quận Bình Thạnh",
    "binh thanh": "Quận Bình Thạnh",
    "tân bình": "Quận Tân Bình",
    "tan binh": "Quận Tân Bình",
    "gò vấp": "Quận Gò Vấp",
    "go vap": "Quận Gò Vấp",
}

# Prefixes that precede a district name, and the aliases accepted without a prefix.
DISTRICT_PREFIXES = ("quận", "huyện", "thành phố", "tp", "tx")
UNPREFIXED_DISTRICT_ALIASES = (
    "thủ đức",
    "thu duc",
    "nhà bè",
    "nha be",
    "cần giờ",
    "củ chi",
)

# Titles that identify an address component as a district, unless it names the city.
DISTRICT_TITLES = ("Quận", "Huyện", "Thành phố")
CITY_NAME = "Hồ Chí Minh"
DISTRICT_NUMBERS = range(1, 13)

# Labels for "other", "is a corner unit" and "undetermined".
OTHER = "Khác"
CORNER = "Phải"
UNDETERMINED = "KXĐ"

# Property type keywords mapped to property classes, in lookup order.
PROPERTY_CLASSES = {
    "penthouse": "Loại Hạng Sang",
    "duplex": "Loại Hạng Sang",
    "officetel": "Loại Văn Phòng",
    "dịch vụ": "Loại Văn Phòng",
    "chung cư": "Loại Chung Cư",
    "căn hộ": "Loại Chung Cư",
    "tập thể": "Loại Tập Thể",
    "cư xá": "Loại Tập Thể",
}
OTHER_PROPERTY_CLASS = "Loại Khác"

# Raw furnishing values mapped to short labels.
FURNISHING_LABELS = {
    "Nội thất cao cấp": "Cao cấp",
    "Nội thất đầy đủ": "Đầy đủ",
    "Hoàn thiện cơ bản": "Cơ bản",
    "Bàn giao thô": "Thô",
}

# Compass directions on the cool side and on the sunny side of a building.
COOL_SIDE = "DongNam_Premium"
SUNNY_SIDE = "TayBac_Baseline"
OTHER_SIDE = "Other"
DIRECTION_SIDES = {
    "Đông": COOL_SIDE,
    "Nam": COOL_SIDE,
    "Đông Nam": COOL_SIDE,
    "Tây": SUNNY_SIDE,
    "Bắc": SUNNY_SIDE,
    "Tây Bắc": SUNNY_SIDE,
    "Tây Nam": SUNNY_SIDE,
}

# Default values for imputing missing fields. The leading space in the legal status label
# matches crawled values, so imputed and observed rows share one category level.
IMPUTATION_DEFAULTS = {
    "giayto": " Giấy tờ khác",
    "tinhtrangnoithat": "Bàn giao thô",
    "huongcuachinh": OTHER,
    "huongbancong": OTHER,
}

# Manual ordinal encodings: handover, furnishing, legal status, property type and direction.
HANDOVER_CODES = {"Đã bàn giao": 1, "Chưa bàn giao": 0}
FURNISHING_CODES = {
    "Nội thất cao cấp": 3,
    "Cao cấp": 3,
    "Nội thất đầy đủ": 2,
    "Đầy đủ": 2,
    "Nội thất cơ bản": 1,
    "Hoàn thiện cơ bản": 1,
    "Cơ bản": 1,
    "Bàn giao thô": 0,
    "Thô": 0,
    "Nhà trống": 0,
}
LEGAL_STATUS_CODES = {
    "Đã có sổ": 2,
    "Sổ hồng": 2,
    "Sổ đỏ": 2,
    "Đang chờ sổ": 1,
    "Đang làm sổ": 1,
    "Giấy tờ khác": 0,
    "Giấy tay": 0,
    "Vi bằng": 0,
    "Hợp đồng mua bán": 0,
}
PROPERTY_CODES = {
    "penthouse": 3,
    "duplex": 3,
    "officetel": 1,
    "dịch vụ": 1,
    "mini": 1,
    "chung cư": 2,
}
DIRECTION_CODES = {
    "KXĐ": 0,
    "Đông": 1,
    "Tây": 2,
    "Nam": 3,
    "Bắc": 4,
    "Đông Nam": 5,
    "Đông Bắc": 6,
    "Tây Nam": 7,
    "Tây Bắc": 8,
}
OTHER_DIRECTION_CODE = 9

# Market segments.
LUXURY_SEGMENT = "Luxury_Segment"
MASS_MARKET = "Mass_Market"

# Strings treated as null in input CSV files.
MISSING_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The category level that encoders assign to missing values.
MISSING_LEVEL = "nan"
